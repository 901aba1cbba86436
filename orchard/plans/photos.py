"""Geotagged photos: photos per locality, the top localities, their top tags.

Places form a fixed-size gazetteer, so after de-duplication by ``place_id``
the place side of every join is small; adaptive execution measures it at run
time and turns the join into a broadcast hash join, so photos are never
shuffled for the join.  Counting uses partial (map-side) aggregation, so a
locality holding a large share of all photos costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.functions.places import (LOCALITY_TYPE, NEIGHBOURHOOD_TYPE, locality_path,
                                      path_to_name)
from orchard.functions.tags import is_place_tag, is_year_tag, place_words, split_tokens
from orchard.operators.bursts import bursts
from orchard.operators.cosine import most_similar
from orchard.operators.nearest import nearest_sites
from orchard.operators.ordered import with_previous
from orchard.operators.ranking import top_k, top_n_per_group
from orchard.session import checkpoint
from orchard.sources.tables import table

TOP_LOCALITIES = 50
TOP_TAGS = 10
SIMILAR_LOCALITIES = 10
#: Seconds between two photos from which a new outing begins.
SESSION_GAP = 6 * 3600


# ---------------------------------------------------------------- operators

def place_localities_of(places: DataFrame) -> DataFrame:
    """One row per place id of a locality or neighbourhood, with its
    locality path and display name.  A repeated place id uses the row with
    the smallest url."""
    best = (places
            .filter(F.col("place_type_id").isin(LOCALITY_TYPE, NEIGHBOURHOOD_TYPE)
                    & (F.length("place_url") > 0) & (F.col("place_id") != ""))
            .groupBy("place_id")
            .agg(F.min(F.struct("place_url", "place_type_id")).alias("p"))
            .select("place_id", "p.place_type_id", "p.place_url"))
    path = locality_path("place_url", "place_type_id")
    return (best.withColumn("locality_path", path)
            .withColumn("locality", path_to_name("locality_path")))


def photos_with_places_of(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Left join of photos to places; a repeated place id uses its row with
    the smallest non-null url (a null url only when all are null)."""
    best = (places.filter(F.col("place_id") != "")
            .groupBy("place_id")
            .agg(F.min(F.struct(F.col("place_url").isNull().alias("no_url"),
                                "place_url", "place_type_id")).alias("p"))
            .select("place_id", "p.place_type_id", "p.place_url"))
    return photos.join(best, "place_id", "left").select(
        "photo_id", "owner", "tags", "date_taken", "place_id", "accuracy",
        "place_type_id", "place_url")


def _counted(photos: DataFrame, require_tags: bool) -> DataFrame:
    return photos.filter(F.col("tags").isNotNull() & (F.col("tags") != "")) if require_tags else photos


def located_photos(photos: DataFrame, places: DataFrame, require_tags: bool = True) -> DataFrame:
    """Photos matched to a locality: (locality_path, locality, tags)."""
    loc = place_localities_of(places).select("place_id", "locality_path", "locality")
    return (_counted(photos, require_tags).select("place_id", "tags").join(loc, "place_id")
            .select("locality_path", "locality", "tags"))


def locality_counts_of(photos: DataFrame, places: DataFrame, require_tags: bool = True) -> DataFrame:
    """Photos per locality. They are counted per place first, so the join sees
    one row for each place instead of each photo."""
    per_place = _counted(photos, require_tags).groupBy("place_id").agg(F.count(F.lit(1)).alias("n"))
    loc = place_localities_of(places).select("place_id", "locality_path", "locality")
    return (per_place.join(loc, "place_id").groupBy("locality_path", "locality")
            .agg(F.sum("n").alias("photo_count")))


def taken_at(written: str = "date_taken") -> Column:
    """The time of a photo, without a time zone: null unless it is a real date
    and time written yyyy-MM-dd HH:mm:ss, with or without a fraction."""
    form = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
    return F.when(F.col(written).rlike(form), F.col(written).try_cast("timestamp_ntz"))


def moves_of(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Moves between localities: neighbours in an owner's photos, ordered by
    time and id, whose localities differ."""
    loc = place_localities_of(places).select("place_id", "locality_path")
    once = photos.select("photo_id", "owner", "place_id", taken_at().alias("taken")).filter("taken IS NOT NULL")
    stops = once.dropDuplicates(["photo_id"]).join(loc, "place_id").select("owner", "taken", "photo_id", "locality_path")
    pairs = with_previous(stops, "owner", ["taken", "photo_id"], ["locality_path"])
    moves = pairs.filter(F.col("previous_locality_path") != F.col("locality_path"))
    per_owner = (moves.groupBy(F.col("previous_locality_path").alias("from_path"), F.col("locality_path").alias("to_path"),
                               "owner").agg(F.count("*").alias("n")))
    return per_owner.groupBy("from_path", "to_path").agg(F.sum("n").alias("n_moves"), F.count("*").alias("n_owners"))


def _seconds(written: str) -> Column:
    """Seconds since 1970 of a time that is written without a time zone."""
    at = F.col(written).cast("timestamp_ntz")
    return F.unix_date(at.cast("date")).cast("long") * 86400 + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)


def stops_of(photos: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Photos counted by owner, slot of ``gap`` seconds and place, with the first and
    last time. All photos of an owner and slot belong to one outing. Photos without
    a real time are left out; each photo is given once."""
    taken = photos.filter(taken_at().isNotNull()).select("owner", "place_id", F.substring("date_taken", 1, 19).alias("taken"))
    return taken.groupBy("owner", F.floor(_seconds("taken") / gap).alias("slot"), "place_id").agg(
        F.min("taken").alias("first_taken"), F.max("taken").alias("last_taken"), F.count("*").alias("n_photos"))


def merged_stops(stops: DataFrame) -> DataFrame:
    """Stops of several sets of photos as one."""
    return stops.groupBy("owner", "slot", "place_id").agg(
        F.min("first_taken").alias("first_taken"), F.max("last_taken").alias("last_taken"), F.sum("n_photos").alias("n_photos"))


def sessions_of(stops: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Outings: runs of an owner's photos, each taken less than ``gap`` seconds after
    the one before. An owner has one row for each slot here, four a day at most,
    however many photos there are."""
    slots = stops.groupBy("owner", "slot").agg(F.min("first_taken").alias("first_taken"), F.max("last_taken").alias("last_taken"))
    in_order = Window.partitionBy("owner").orderBy("slot")
    pause = _seconds("first_taken") - F.lag(_seconds("last_taken")).over(in_order)
    begun = slots.withColumn("begins", F.when(F.coalesce(pause < gap, F.lit(False)), 0).otherwise(1))
    session = begun.select("owner", "slot", F.sum("begins").over(in_order).alias("session"))
    places = (stops.join(session, ["owner", "slot"]).groupBy("owner", "session", "place_id")
              .agg(F.min("first_taken").alias("first_taken"), F.max("last_taken").alias("last_taken"), F.sum("n_photos").alias("n_photos")))
    return places.groupBy("owner", "session").agg(
        F.min("first_taken").alias("first_taken"), F.max("last_taken").alias("last_taken"), F.sum("n_photos").alias("n_photos"),
        F.count_if(F.col("place_id") != "").alias("n_places")).drop("session")


def nearest_localities_of(places: DataFrame) -> DataFrame:
    """The nearest locality of each place id that has none itself; null if the place or
    all localities lack a point. A repeated id lies at its smallest latitude."""
    found = place_localities_of(places)
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    at = places.filter(valid).groupBy("place_id").agg(F.min(F.struct("latitude", "longitude")).alias("at")).select("place_id", "at.*")
    localities = found.filter(F.col("place_type_id") == LOCALITY_TYPE)
    sites = localities.join(at, "place_id").select(F.struct("place_id", "locality_path").alias("site"), "latitude", "longitude")
    without = places.select("place_id").filter("place_id IS NOT NULL").distinct().join(found, "place_id", "left_anti")
    near = nearest_sites(without.join(at, "place_id").withColumnRenamed("place_id", "id"), sites)
    return without.join(near, F.col("place_id") == F.col("id"), "left").select(
        without["place_id"], F.col("site.place_id").alias("nearest_place_id"), "site.locality_path", "distance_m")


def similar_localities_of(tag_counts: DataFrame, keep: int = SIMILAR_LOCALITIES) -> DataFrame:
    """The localities whose tags are most alike. A tag weighs its count times the
    logarithm of how rare it is among localities."""
    counts = checkpoint(tag_counts)
    localities = counts.select("locality_path").distinct().count()
    rarity = counts.groupBy("tag").agg(F.log(localities / F.count("*")).alias("rarity")).filter("rarity > 0")
    weights = counts.join(rarity, "tag").select(
        F.col("locality_path").alias("item"), F.col("tag").alias("term"), (F.col("tag_count") * F.col("rarity")).alias("weight"))
    return most_similar(weights, keep).select(F.col("item").alias("locality_path"), F.col("rank").alias("similar_rank"),
                                              F.col("other").alias("similar_path"), "similarity")


def top_localities_of(counts: DataFrame, k: int = TOP_LOCALITIES) -> DataFrame:
    order = [F.col("photo_count").desc(), F.col("locality").desc(),
             F.col("locality_path").desc()]
    return top_k(counts, order, k).select("rank", "locality_path", "locality", "photo_count")


def surviving_tags(located: DataFrame) -> DataFrame:
    """One row per tag occurrence that is neither a place nor a year tag.
    The path words are computed once per photo, before tags are exploded."""
    tags = (located
            .select("locality_path", place_words("locality_path").alias("__words"),
                    F.explode(split_tokens("tags")).alias("tag")))
    return (tags.filter(~is_place_tag("tag", words="__words") & ~is_year_tag("tag"))
            .select("locality_path", "tag"))


def tag_counts_of(located: DataFrame) -> DataFrame:
    return (surviving_tags(located).groupBy("locality_path", "tag")
            .agg(F.count(F.lit(1)).alias("tag_count")))


def top_tags_of(tag_counts: DataFrame, n: int = TOP_TAGS) -> DataFrame:
    order = [F.col("tag_count").desc(), F.col("tag").desc()]
    return (top_n_per_group(tag_counts, ["locality_path"], order, n, "tag_rank")
            .select("locality_path", "tag_rank", "tag", "tag_count"))


def render_ranked_terms(ranked: DataFrame, key: str, rank: str, term: str, count: str,
                        out: str) -> DataFrame:
    """``term=count,`` entries in rank order joined by one space; groups hold
    at most the ranked n rows, so the collected list is bounded."""
    entries = F.array_sort(F.collect_list(F.struct(rank, term, count)))
    text = F.array_join(F.transform(entries, lambda e: F.concat(
        e[term], F.lit("="), e[count].cast("string"), F.lit(","))), " ")
    return ranked.groupBy(key).agg(text.alias(out))


# --------------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, root, "photos"), table(spark, root, "places")


def place_localities(spark: SparkSession, root: str) -> DataFrame:
    """Each locality or neighbourhood place with its locality path and name."""
    return place_localities_of(table(spark, root, "places"))


def photos_with_places(spark: SparkSession, root: str) -> DataFrame:
    """Every photo row with the type and url of its place (null if unknown)."""
    return photos_with_places_of(*_inputs(spark, root))


def photo_tags_exploded(spark: SparkSession, root: str) -> DataFrame:
    """One row per non-empty tag token of each photo, 1-based position."""
    photos = table(spark, root, "photos").select("photo_id", "place_id", "tags")
    return photos.select("photo_id", "place_id",
                         F.posexplode(split_tokens("tags")).alias("pos", "tag")) \
        .select("photo_id", "place_id", (F.col("pos") + 1).cast("int").alias("position"), "tag")


def locality_photo_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tagged photos per locality, neighbourhoods folded into localities."""
    return locality_counts_of(*_inputs(spark, root))


def locality_all_photo_counts(spark: SparkSession, root: str) -> DataFrame:
    """Photos per locality, untagged photos included."""
    return locality_counts_of(*_inputs(spark, root), require_tags=False)


def top_localities(spark: SparkSession, root: str, k: int = TOP_LOCALITIES) -> DataFrame:
    """The k localities with the most tagged photos, ranked."""
    return top_localities_of(locality_counts_of(*_inputs(spark, root)), k)


def locality_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every surviving tag in every locality."""
    return tag_counts_of(located_photos(*_inputs(spark, root)))


def locality_top_tags_all(spark: SparkSession, root: str, n: int = TOP_TAGS) -> DataFrame:
    """The n most frequent surviving tags of every locality."""
    return top_tags_of(tag_counts_of(located_photos(*_inputs(spark, root))), n)


def top_locality_tags(spark: SparkSession, root: str, k: int = TOP_LOCALITIES,
                      n: int = TOP_TAGS) -> DataFrame:
    """Report line per top locality: rank, name, photo count, top n tags.

    The k top localities (a k-row list, safe to broadcast) filter the
    located photos before tags are exploded, so only their photos are split.
    """
    photos, places = _inputs(spark, root)
    located = located_photos(photos, places)
    top = top_localities_of(located.groupBy("locality_path", "locality")
                            .agg(F.count(F.lit(1)).alias("photo_count")), k)
    top_located = located.join(F.broadcast(top.select("locality_path")), "locality_path",
                               "left_semi")
    ranked = top_tags_of(tag_counts_of(top_located), n)
    lines = render_ranked_terms(ranked, "locality_path", "tag_rank", "tag", "tag_count",
                                "top_tags")
    return (F.broadcast(top).join(lines, "locality_path")
            .select("rank", "locality", "photo_count", "top_tags"))


def approx_top_locality_tags(spark: SparkSession, root: str, k: int = TOP_LOCALITIES,
                             n: int = TOP_TAGS, tracked: int = 10000) -> DataFrame:
    """Approximate top n tags of each top locality from a mergeable
    frequent-items sketch per locality (``approx_top_k``).

    Sketches merge map-side, so no task holds a locality's distinct tags;
    the estimate error is a small fraction (about 3.5 / tracked) of the
    locality's tag occurrences.
    """
    photos, places = _inputs(spark, root)
    located = located_photos(photos, places)
    top = top_localities_of(located.groupBy("locality_path", "locality")
                            .agg(F.count(F.lit(1)).alias("photo_count")), k)
    top_located = located.join(F.broadcast(top.select("locality_path")), "locality_path",
                               "left_semi")
    sketch = F.expr(f"approx_top_k(tag, {n}, {tracked})")
    per_loc = surviving_tags(top_located).groupBy("locality_path").agg(sketch.alias("top"))
    items = per_loc.select("locality_path", F.explode("top").alias("e")).select(
        "locality_path", F.col("e.item").alias("tag"), F.col("e.count").cast("long").alias("est_count"))
    order = [F.col("est_count").desc(), F.col("tag").desc()]
    return (top_n_per_group(items, ["locality_path"], order, n, "tag_rank")
            .select("locality_path", "tag_rank", "tag", "est_count"))


def locality_flows(spark: SparkSession, root: str) -> DataFrame:
    """Where photographers go next: moves between localities, with the number
    of owners who made them."""
    moves = moves_of(*_inputs(spark, root))
    return moves.select("from_path", "to_path", path_to_name("from_path").alias("from_locality"),
                        path_to_name("to_path").alias("to_locality"), "n_moves", "n_owners")


def tag_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a tag was suddenly used far more often than usual, such
    as festivals or storms."""
    photos = (table(spark, root, "photos").select("photo_id", "tags", taken_at().cast("date").alias("day"))
              .filter("day IS NOT NULL").dropDuplicates(["photo_id"]))
    tags = F.array_distinct(F.filter(F.split("tags", " "), lambda t: t != ""))
    events = photos.select("day", F.explode(tags).alias("kind")).groupBy("kind", "day").agg(F.count("*").alias("n"))
    found = bursts(events, photos.groupBy("day").agg(F.count("*").alias("cases")))
    return found.select(F.col("kind").alias("tag"), "first_day", "last_day", F.col("n").alias("n_photos"), "weight")


def photo_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every photographer's outings, with their photos and places."""
    return sessions_of(stops_of(table(spark, root, "photos").dropDuplicates(["photo_id"])))


def nearest_localities(spark: SparkSession, root: str) -> DataFrame:
    """The nearest locality of every place without one, so that its photos can
    count in locality statistics."""
    return nearest_localities_of(table(spark, root, "places"))


def similar_localities(spark: SparkSession, root: str) -> DataFrame:
    """Where else to go: the ten localities tagged most like each one."""
    return similar_localities_of(locality_tag_counts(spark, root))


# ---------------------------------------------------- result SQL (DuckDB)
# Each statement runs over views named after the tables and states what the
# job of the same name returns; tests compare the two.

_LOCALITIES_SQL = """
loc AS (
  SELECT place_id, min({'u': place_url, 't': place_type_id}) AS p
  FROM places
  WHERE place_type_id IN (7, 22) AND length(place_url) > 0 AND place_id <> ''
  GROUP BY place_id),
lp AS (
  SELECT place_id,
         CASE WHEN p.t = 22 THEN regexp_replace(p.u, '/[^/]*$', '') ELSE p.u END AS locality_path
  FROM loc),
named AS (
  SELECT place_id, locality_path,
         translate(array_to_string(list_reverse(list_filter(string_split(locality_path, '/'),
                   lambda x: x <> '')), ', '), '+', ' ') AS locality
  FROM lp),
located AS (
  SELECT n.locality_path, n.locality, ph.tags
  FROM photos ph JOIN named n ON ph.place_id = n.place_id
  WHERE ph.tags IS NOT NULL AND ph.tags <> '')
"""

LOCALITY_PHOTO_COUNTS_SQL = "WITH " + _LOCALITIES_SQL + """
SELECT locality_path, locality, count(*) AS photo_count FROM located GROUP BY 1, 2
"""

TOP_LOCALITIES_SQL = "WITH " + _LOCALITIES_SQL + """,
counts AS (SELECT locality_path, locality, count(*) AS photo_count FROM located GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY photo_count DESC, locality DESC, locality_path DESC) AS INT) AS rank,
       locality_path, locality, photo_count
FROM counts ORDER BY rank LIMIT 50
"""

_TAGS_SQL = """,
tags AS (
  SELECT locality_path, tag
  FROM (SELECT locality_path, unnest(string_split(tags, ' ')) AS tag FROM located)
  WHERE tag <> ''),
kept AS (
  SELECT * FROM tags
  WHERE NOT list_contains(list_transform(string_split(locality_path, '/'),
                                         lambda s: lower(replace(s, '+', ''))), lower(tag))
    AND NOT coalesce(
        regexp_matches(trim(regexp_replace(tag, '[^\\x00-\\x7F]', '', 'g')), '^[0-9]+$')
        AND TRY_CAST(trim(regexp_replace(tag, '[^\\x00-\\x7F]', '', 'g')) AS DECIMAL(38,0))
            BETWEEN 1900 AND 2020, false)),
tag_counts AS (SELECT locality_path, tag, count(*) AS tag_count FROM kept GROUP BY 1, 2)
"""

LOCALITY_TAG_COUNTS_SQL = "WITH " + _LOCALITIES_SQL + _TAGS_SQL + """
SELECT * FROM tag_counts
"""

LOCALITY_TOP_TAGS_ALL_SQL = "WITH " + _LOCALITIES_SQL + _TAGS_SQL + """
SELECT locality_path, tag_rank, tag, tag_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY locality_path
                                    ORDER BY tag_count DESC, tag DESC) AS INT) AS tag_rank
  FROM tag_counts) WHERE tag_rank <= 10
"""

TOP_LOCALITY_TAGS_SQL = "WITH " + _LOCALITIES_SQL + _TAGS_SQL + """,
counts AS (SELECT locality_path, locality, count(*) AS photo_count FROM located GROUP BY 1, 2),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY photo_count DESC, locality DESC, locality_path DESC) AS INT)
         AS rank, * FROM counts ORDER BY rank LIMIT 50),
ranked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY locality_path ORDER BY tag_count DESC, tag DESC) AS r
    FROM tag_counts WHERE locality_path IN (SELECT locality_path FROM top)) WHERE r <= 10)
SELECT t.rank, t.locality, t.photo_count,
       string_agg(r.tag || '=' || CAST(r.tag_count AS VARCHAR) || ',', ' ' ORDER BY r.r) AS top_tags
FROM top t JOIN ranked r ON t.locality_path = r.locality_path
GROUP BY t.rank, t.locality, t.photo_count
"""

PLACE_LOCALITIES_SQL = "WITH " + _LOCALITIES_SQL + """
SELECT l.place_id, l.p.t AS place_type_id, l.p.u AS place_url, n.locality_path, n.locality
FROM loc l JOIN named n USING (place_id)
"""

PHOTOS_WITH_PLACES_SQL = """
WITH best AS (
  SELECT place_id, min({'no_url': place_url IS NULL, 'u': place_url, 't': place_type_id}) AS p
  FROM places WHERE place_id <> '' GROUP BY place_id)
SELECT ph.photo_id, ph.owner, ph.tags, ph.date_taken, ph.place_id, ph.accuracy,
       b.p.t AS place_type_id, b.p.u AS place_url
FROM photos ph LEFT JOIN best b ON ph.place_id = b.place_id
"""

PHOTO_TAGS_EXPLODED_SQL = """
WITH t AS (SELECT photo_id, place_id, list_filter(string_split(tags, ' '), lambda x: x <> '') AS toks
           FROM photos WHERE tags IS NOT NULL)
SELECT photo_id, place_id, CAST(generate_subscripts(toks, 1) AS INT) AS position, unnest(toks) AS tag
FROM t
"""

LOCALITY_ALL_PHOTO_COUNTS_SQL = "WITH " + _LOCALITIES_SQL.replace(
    "WHERE ph.tags IS NOT NULL AND ph.tags <> ''", "") + """
SELECT locality_path, locality, count(*) AS photo_count FROM located GROUP BY 1, 2
"""

LOCALITY_FLOWS_SQL = "WITH " + _LOCALITIES_SQL + r""",
once AS (
  SELECT DISTINCT photo_id, owner, place_id, try_cast(date_taken AS TIMESTAMP) AS taken FROM photos
  WHERE regexp_full_match(date_taken, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')),
stops AS (
  SELECT owner, locality_path AS to_path, locality AS to_locality,
         lag(locality_path) OVER w AS from_path, lag(locality) OVER w AS from_locality
  FROM once JOIN named USING (place_id) WHERE taken IS NOT NULL
  WINDOW w AS (PARTITION BY owner ORDER BY taken, photo_id))
SELECT from_path, to_path, from_locality, to_locality, count(*) AS n_moves, count(DISTINCT owner) AS n_owners
FROM stops WHERE from_path <> to_path GROUP BY ALL
"""

PHOTO_SESSIONS_SQL = r"""
WITH once AS (
  SELECT DISTINCT photo_id, owner, place_id, date_trunc('second', try_cast(date_taken AS TIMESTAMP)) AS taken FROM photos
  WHERE regexp_full_match(date_taken, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')),
begun AS (
  SELECT *, coalesce(taken - lag(taken) OVER (PARTITION BY owner ORDER BY taken) < INTERVAL 6 HOUR, false) AS goes_on
  FROM once WHERE taken IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY owner ORDER BY taken) AS session FROM begun)
SELECT owner, strftime(min(taken), '%Y-%m-%d %H:%M:%S') AS first_taken, strftime(max(taken), '%Y-%m-%d %H:%M:%S') AS last_taken,
       count(*) AS n_photos, count(DISTINCT nullif(place_id, '')) AS n_places
FROM numbered GROUP BY owner, session
"""

NEAREST_LOCALITIES_SQL = "WITH " + _LOCALITIES_SQL + """,
point AS (
  SELECT place_id, min({'a': latitude, 'o': longitude}) AS p FROM places
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY place_id),
sites AS (SELECT place_id, locality_path, point.p FROM loc JOIN named USING (place_id) JOIN point USING (place_id) WHERE loc.p.t = 7),
lacking AS (SELECT DISTINCT place_id FROM places WHERE place_id NOT IN (SELECT place_id FROM loc)),
pairs AS (
  SELECT l.place_id, s.place_id AS site, s.locality_path,
         sin(radians(s.p.a - point.p.a) / 2) ** 2
         + cos(radians(s.p.a)) * cos(radians(point.p.a)) * sin(radians(s.p.o - point.p.o) / 2) ** 2 AS h
  FROM lacking l JOIN point USING (place_id) CROSS JOIN sites s),
best AS (
  SELECT place_id, min({'d': CAST(round(2 * 6371000 * asin(sqrt(least(h, 1)))) AS BIGINT), 's': site, 'l': locality_path}) AS b
  FROM pairs GROUP BY place_id)
SELECT place_id, b.s AS nearest_place_id, b.l AS locality_path, b.d AS distance_m FROM lacking LEFT JOIN best USING (place_id)
"""

SIMILAR_LOCALITIES_SQL = "WITH " + _LOCALITIES_SQL + _TAGS_SQL + """,
rarity AS (
  SELECT tag, ln((SELECT count(DISTINCT locality_path) FROM tag_counts) / count(*)) AS r FROM tag_counts GROUP BY tag),
weights AS (SELECT locality_path, tag, tag_count * r AS w FROM tag_counts JOIN rarity USING (tag) WHERE r > 0),
lengths AS (SELECT locality_path, sqrt(sum(w * w)) AS length FROM weights GROUP BY locality_path),
products AS (
  SELECT a.locality_path, b.locality_path AS similar_path, sum(a.w * b.w) AS product
  FROM weights a JOIN weights b ON a.tag = b.tag AND a.locality_path <> b.locality_path GROUP BY ALL),
pairs AS (
  SELECT p.locality_path, similar_path, least(round(product / a.length / b.length, 9), 1) AS similarity
  FROM products p JOIN lengths a ON p.locality_path = a.locality_path JOIN lengths b ON similar_path = b.locality_path)
SELECT locality_path, CAST(row_number() OVER (PARTITION BY locality_path ORDER BY similarity DESC, similar_path) AS INT) AS similar_rank,
       similar_path, similarity
FROM pairs WHERE similarity > 0 QUALIFY similar_rank <= 10
"""
