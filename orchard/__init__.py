"""orchard: batch analytics jobs expressed as Spark DataFrame plans.

Six workloads share one package:

* photos      - tagged photos per locality, top localities and their top tags
* cytometry   - gated measurements, researcher attribution, k-means with trimming
* genes       - cancer patients, strongly expressed genes, itemsets and rules
* vectors     - a class-mean similarity classifier and its evaluation
* images      - standardisation, PCA, forest, boosted stumps, neural network
* contacts    - keyword-block contact files and an ordered change log

``orchard.plans`` holds one function per job taking ``(spark, tables_dir)``;
``orchard.operators`` and ``orchard.functions`` hold the reusable pieces.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
