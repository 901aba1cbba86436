"""Contact book: load a keyword-block file, replay an ordered command log.

The book arrives as (line_no, line) and the log as (seq, line).  Adds are
validated like book records and upsert by (name ignoring case, birthday);
deletes of a valid key remove it; queries read the table as it stood when
they were issued.  See ``orchard.operators.contacts`` for how replay is
expressed as aggregations instead of a row-by-row loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import contacts as K
from orchard.operators.graph import components
from orchard.operators.likeness import alike_within
from orchard.operators.selection import keep_smallest
from orchard.session import checkpoint
from orchard.sources.tables import table


def _book(spark: SparkSession, root: str) -> DataFrame:
    return K.validate(K.blocks_of(table(spark, root, "contact_book_lines")))


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return K.parse_commands(table(spark, root, "contact_commands"))


def contact_events(spark: SparkSession, root: str, adds: bool = True, deletes: bool = True) -> DataFrame:
    """Accepted book records and valid commands as events for a replay."""
    book = K.book_events(_book(spark, root))
    if not adds and not deletes:
        return book
    return book.unionByName(K.command_events(_parsed(spark, root), adds=adds, deletes=deletes))


def contact_book_blocks(spark: SparkSession, root: str) -> DataFrame:
    """One raw record per keyword block, positioned at its first line."""
    return K.blocks_of(table(spark, root, "contact_book_lines"))


def validate_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Each block validated: accepted flag and normalised fields."""
    return _book(spark, root).select("position", "accepted", *K.CONTACT_COLUMNS)


def load_contact_book(spark: SparkSession, root: str) -> DataFrame:
    """Accepted book records folded in file order into unique keys."""
    return K.replay(contact_events(spark, root, adds=False, deletes=False))


def contact_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Book blocks and add commands rejected for a bad name or birthday."""
    book = _book(spark, root).filter(~F.col("accepted")).select(
        F.lit("book").alias("source"), "position", "name", F.col("birthday_raw").alias("birthday"),
        K.rejection_reason().alias("reason"))
    adds = K.validate(_parsed(spark, root).filter(F.col("op") == "add")).filter(~F.col("accepted"))
    cmd = adds.select(F.lit("command").alias("source"), F.col("seq").alias("position"), "name",
                      F.col("birthday_raw").alias("birthday"), K.rejection_reason().alias("reason"))
    return book.unionByName(cmd)


def likely_duplicate_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Records of the book that likely describe one person, for review: they share
    a birthday, phone or email and their names differ by two letters at most,
    directly or through others. Rejected records take part."""
    book = checkpoint(validate_contacts(spark, root).filter(F.col("name").isNotNull()).select(
        "position", "accepted", "name", F.col("birthday").cast("string").alias("birthday"), "phone", F.lower("email").alias("email")))
    shared = F.explode(F.array(*[F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c} "), c)) for c in ("birthday", "phone", "email")]))
    records = book.select(F.col("position").alias("id"), F.lower("name").alias("name"), shared.alias("block")).filter("block IS NOT NULL")
    groups = checkpoint(components(alike_within(records)))
    sizes = groups.groupBy("root").agg(F.count("*").alias("group_size"))
    return book.join(groups.join(sizes, "root"), F.col("position") == F.col("node")).select(
        "position", F.col("root").alias("group_position"), "group_size", "accepted", "name")


def parse_contact_commands(spark: SparkSession, root: str) -> DataFrame:
    """Typed change and lookup rows of the recognised command lines."""
    return _parsed(spark, root)


def upsert_contacts(spark: SparkSession, root: str) -> DataFrame:
    """The book with every valid add applied as an upsert; deletes ignored."""
    return K.replay(contact_events(spark, root, adds=True, deletes=False))


def delete_contacts(spark: SparkSession, root: str) -> DataFrame:
    """The book without the contacts named by valid deletes; adds ignored."""
    return K.replay(contact_events(spark, root, adds=False, deletes=True))


def maintain_contacts(spark: SparkSession, root: str) -> DataFrame:
    """The final contact table after the whole command log."""
    return K.replay(contact_events(spark, root))


def contact_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every contact, for audits of who was listed when."""
    return K.history(load_contact_book(spark, root), K.command_events(_parsed(spark, root)))


def median_seq(commands: DataFrame) -> int | None:
    """Lower middle seq of the log, found without sorting it in one task."""
    n = commands.count()
    if n == 0:
        return None
    one = commands.select(F.lit(0).alias("g"), "seq")
    kept = keep_smallest(one, "g", ["seq"], {0: (n + 1) // 2}, sizes={0: n})
    return kept.agg(F.max("seq")).first()[0]


def contact_snapshot_as_of(spark: SparkSession, root: str, as_of_seq: int | None = None) -> DataFrame:
    """The table after replaying commands with seq <= as_of_seq (default:
    the median seq)."""
    if as_of_seq is None:
        as_of_seq = median_seq(table(spark, root, "contact_commands"))
    events = contact_events(spark, root)
    if as_of_seq is not None:
        events = events.filter((F.col("phase") == 0) | (F.col("ord") <= as_of_seq))
    return K.replay(events)


def resume_from_snapshot(snapshot: DataFrame, parsed_after: DataFrame) -> DataFrame:
    """Replay the remaining parsed commands on a saved snapshot."""
    return K.replay(K.snapshot_events(snapshot).unionByName(K.command_events(parsed_after)))


def contacts_unknown_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Valid deletes whose contact is absent when they run."""
    return K.unknown_deletes(contact_events(spark, root))


def contact_lookup_results(spark: SparkSession, root: str) -> DataFrame:
    """Matches of every lookup against the table before its seq."""
    return K.lookups(contact_events(spark, root), _parsed(spark, root))


def export_contact_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The final table rendered as keyword blocks."""
    return K.export_blocks(maintain_contacts(spark, root))


# ---------------------------------------------------- result SQL (DuckDB)

_BLOCKS_SQL = r"""
l AS (SELECT line_no, line, coalesce(regexp_matches(line, '^\s*$'), true) AS blank
      FROM contact_book_lines),
b AS (SELECT *, max(CASE WHEN blank THEN line_no END)
                  OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_blank
      FROM l),
t AS (SELECT line_no, coalesce(prev_blank, -1) AS block,
             regexp_replace(line, '^\s+|\s+$', '', 'g') AS txt FROM b WHERE NOT blank),
w AS (SELECT line_no, block, txt, lower(regexp_extract(txt, '^(\S+)', 1)) AS word,
             regexp_replace(regexp_extract(txt, '^\S+([\s\S]*)$', 1), '^\s+|\s+$', '', 'g') AS val
      FROM t),
blocks AS (
  SELECT min(line_no) AS position,
         nullif(arg_max(val, line_no) FILTER (WHERE word = 'name'), '') AS name,
         nullif(arg_max(val, line_no) FILTER (WHERE word = 'birthday'), '') AS birthday,
         nullif(arg_max(val, line_no) FILTER (WHERE word = 'phone'), '') AS phone,
         nullif(arg_max(val, line_no) FILTER (WHERE word = 'email'), '') AS email,
         nullif(string_agg(CASE WHEN word = 'address' THEN val
                                WHEN word NOT IN ('name', 'birthday', 'phone', 'email') THEN txt END,
                           ' ' ORDER BY line_no)
                FILTER (WHERE (word = 'address' AND val <> '')
                              OR word NOT IN ('name', 'birthday', 'phone', 'email', 'address')), '')
           AS address
  FROM w GROUP BY block)
"""

CONTACT_BOOK_BLOCKS_SQL = "WITH " + _BLOCKS_SQL + "SELECT * FROM blocks"

VALIDATE_CONTACTS_SQL = "WITH " + _BLOCKS_SQL + r""",
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(birthday, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
         THEN CAST(try_strptime(lpad(split_part(birthday, '-', 1), 2, '0') || '-' ||
                                lpad(split_part(birthday, '-', 2), 2, '0') || '-' ||
                                split_part(birthday, '-', 3), '%d-%m-%Y') AS DATE) END AS bd,
    list_filter(string_split(regexp_replace(address, '^\s+|\s+$', '', 'g'), ','),
                lambda p: upper(regexp_extract(p, '^\s*(\S+)', 1)) = 'NSW'
                          AND length(regexp_extract(p, '^\s*\S+([\s\S]*)$', 1)) > 0) AS deciding,
    string_split(email, '@') AS email_sides, string_split(email_sides[2], '.') AS labels
  FROM blocks)
SELECT position,
       coalesce(regexp_full_match(name, '[A-Za-z ]+'), false)
         AND bd IS NOT NULL AND bd < DATE '2024-01-01' AS accepted,
       name,
       CASE WHEN bd < DATE '2024-01-01' THEN bd END AS birthday,
       CASE WHEN regexp_full_match(phone, '[0-9]+')
            THEN CASE WHEN ltrim(phone, '0') = '' THEN '0' ELSE ltrim(phone, '0') END END AS phone,
       CASE WHEN len(email_sides) = 2 AND email_sides[1] <> ''
                 AND translate(lower(email_sides[1]), 'abcdefghijklmnopqrstuvwxyz0123456789.!#$%&''*+/=?^_`{|}~-', '') = ''
                 AND ((len(labels) > 1 AND len(labels[-1]) > 1
                       AND len(list_filter(labels, lambda x: regexp_full_match(x, '[A-Za-z0-9-]+'))) = len(labels)
                       AND regexp_full_match(labels[-1], '[A-Za-z]+'))
                      OR (email_sides[2][1] = '[' AND email_sides[2][-1] = ']' AND len(labels) = 4
                          AND len(list_filter(string_split(email_sides[2][2:-2], '.'),
                                              lambda x: regexp_full_match(x, '[0-9]{1,3}'))) = 4))
            THEN email END AS email,
       CASE WHEN regexp_full_match(regexp_replace(regexp_extract(deciding[1], '^\s*\S+([\s\S]*)$', 1),
                                                  '^\s+|\s+$', '', 'g'), '[ 0-9]+')
            THEN address END AS address
FROM v
"""

PARSE_CONTACT_COMMANDS_SQL = r"""
WITH c AS (
  SELECT seq, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM contact_commands),
v AS (
  SELECT seq, lower(regexp_extract(t, '^(\S+)', 1)) AS verb,
         regexp_replace(regexp_extract(t, '^\S+([\s\S]*)$', 1), '^\s+|\s+$', '', 'g') AS rest
  FROM c),
p AS (
  SELECT *, list_transform(string_split(rest, ';'), lambda x: {
              'k': lower(regexp_extract(regexp_replace(x, '^\s+|\s+$', '', 'g'), '^(\S+)', 1)),
              'v': regexp_replace(regexp_extract(regexp_replace(x, '^\s+|\s+$', '', 'g'),
                                                 '^\S+([\s\S]*)$', 1), '^\s+|\s+$', '', 'g')}) AS kv,
         lower(regexp_extract(rest, '^(\S+)', 1)) AS qf
  FROM v)
SELECT seq,
  CASE WHEN verb = 'add' THEN 'add' WHEN verb = 'delete' THEN 'delete'
       WHEN verb = 'query' AND qf IN ('name', 'birthday', 'phone') THEN 'query'
       WHEN verb = 'save' THEN 'save' END AS op,
  CASE WHEN verb = 'add' THEN nullif(list_filter(kv, lambda e: e.k = 'name')[-1].v, '')
       WHEN verb = 'delete' THEN nullif(regexp_replace(split_part(rest, ';', 1), '^\s+|\s+$', '', 'g'), '')
  END AS name,
  CASE WHEN verb = 'add' THEN nullif(list_filter(kv, lambda e: e.k = 'birthday')[-1].v, '')
       WHEN verb = 'delete' AND contains(rest, ';')
         THEN nullif(regexp_replace(regexp_extract(rest, '^[^;]*;([\s\S]*)$', 1), '^\s+|\s+$', '', 'g'), '')
  END AS birthday,
  CASE WHEN verb = 'add' THEN nullif(list_filter(kv, lambda e: e.k = 'phone')[-1].v, '') END AS phone,
  CASE WHEN verb = 'add' THEN nullif(list_filter(kv, lambda e: e.k = 'email')[-1].v, '') END AS email,
  CASE WHEN verb = 'add' THEN nullif(array_to_string(list_transform(
         list_filter(kv, lambda e: e.k = 'address' AND e.v <> ''), lambda e: e.v), ' '), '') END AS address,
  CASE WHEN verb = 'query' AND qf IN ('name', 'birthday', 'phone') THEN qf END AS field,
  CASE WHEN verb = 'query' AND qf IN ('name', 'birthday', 'phone')
       THEN regexp_replace(regexp_extract(rest, '^\S+([\s\S]*)$', 1), '^\s+|\s+$', '', 'g') END AS value
FROM p
WHERE verb IN ('add', 'delete', 'save') OR (verb = 'query' AND qf IN ('name', 'birthday', 'phone'))
"""
