"""Jobs against their result SQL on the odd tables (nulls, repeated rows,
repeated keys)."""
import os

import pytest

from orchard.plans import contacts, cytometry, genes, photos, vectors
from tests.conftest import duck_rows, rows_of

CASES = [
    (photos, "locality_photo_counts"), (photos, "top_locality_tags"), (photos, "photos_with_places"),
    (photos, "locality_tag_counts"),
    (cytometry, "sample_valid_counts"), (cytometry, "researcher_measurement_counts"),
    (cytometry, "initial_centres"),
    (genes, "cancer_type_counts"), (genes, "frequent_gene_sets"), (genes, "gene_rules_overlap"),
    (vectors, "classify_vectors"), (vectors, "vector_classifier_evaluation"),
    (contacts, "validate_contacts"), (contacts, "parse_contact_commands"),
]
TABLES = ["places", "photos", "experiments", "measurements", "patients", "gene_expression",
          "doc_vectors", "doc_labels", "contact_book_lines", "contact_commands"]


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_odd_tables_match_sql(spark, odd, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    assert rows_of(getattr(module, name)(spark, odd)) == duck_rows(odd, sql, TABLES)
