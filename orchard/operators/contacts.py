"""Contact records: keyword blocks, command parsing, validation and replay.

Replay never walks the log row by row.  Every accepted book record and add
command, and every valid delete, becomes an event keyed by (lower-case name,
birthday) and ordered by (phase, ord): phase 0 for book records in file
order, phase 1 for commands in ``seq`` order.  The state of a key after any
prefix of the log is a set of "latest event" maxima:

* present when its latest add comes after its latest delete;
* each optional field is the latest non-null value of an add that comes
  after the latest delete (a re-added contact inherits nothing);
* the name is the spelling of the latest add.

For the final table these maxima are one aggregation per key with partial
(map-side) aggregation.  For answers "as of" each command they come from
``prefix_max``, which never sorts a whole key in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.functions.contacts import (AS_OF, blank_to_null, is_valid_name, normalize_address,
                                        normalize_date, normalize_email, normalize_phone, strip)
from orchard.operators.ordered import prefix_max, row_number_within
from orchard.session import checkpoint

FIELDS = ("name", "birthday", "phone", "email")
OPTIONAL = ("phone", "email", "address")
KEYWORDS = (*FIELDS, "address")
QUERY_FIELDS = ("name", "birthday", "phone")
CONTACT_COLUMNS = ["name", "birthday", "phone", "email", "address"]


def _first_word(c: Column) -> Column:
    return F.regexp_extract(c, "^(\\S+)", 1)


def _after_first_word(c: Column) -> Column:
    return strip(F.regexp_extract(c, "^\\S+([\\s\\S]*)$", 1))


# ------------------------------------------------------------------- blocks

def blocks_of(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Raw records of a keyword-block file given as (line_no, line).

    Blocks are separated by runs of blank lines.  name, birthday, phone and
    email take their last value; address values and lines with an unknown
    first word are joined in order with one space into the address.
    """
    blank = F.coalesce(F.col("line").rlike("^\\s*$"), F.lit(True))
    kw = {} if width is None else {"width": width}
    scanned = prefix_max(lines.select("line_no", "line"), [], None, "line_no",
                         {"prev_blank": F.when(blank, F.col("line_no"))}, **kw)
    t = strip(F.col("line"))
    word = F.lower(_first_word(t))
    value = _after_first_word(t)
    rows = (scanned.filter(~blank)
            .select("line_no", F.coalesce("prev_blank", F.lit(-(1 << 62))).alias("block"),
                    word.alias("word"), value.alias("value"), t.alias("text")))
    aggs = [F.min("line_no").alias("position")]
    for f in FIELDS:
        aggs.append(F.max(F.when(F.col("word") == f, F.struct("line_no", "value")))["value"].alias(f))
    piece = (F.when(F.col("word") == "address", F.col("value"))
             .when(~F.col("word").isin(*KEYWORDS), F.col("text")))
    aggs.append(F.collect_list(F.when(F.length(piece) > 0, F.struct("line_no", piece.alias("p"))))
                .alias("pieces"))
    per_block = rows.groupBy("block").agg(*aggs)
    address = F.array_join(F.transform(F.array_sort("pieces"), lambda e: e["p"]), " ")
    return per_block.select("position", *[blank_to_null(f).alias(f) for f in FIELDS],
                            blank_to_null(address).alias("address"))


# ----------------------------------------------------------------- commands

def parse_commands(commands: DataFrame) -> DataFrame:
    """Typed rows of recognised command lines (seq, line).

    add: ';'-separated 'keyword value' parts; delete: 'NAME; BIRTHDAY';
    query: 'FIELD VALUE' for name, birthday or phone; save.  Verbs ignore
    case; other lines are dropped."""
    t = strip(F.col("line"))
    # verb, rest and the parsed parts are computed once per line and reused
    stage = commands.select("seq", F.lower(_first_word(t)).alias("verb"),
                            _after_first_word(t).alias("rest"))
    parts = F.transform(F.split("rest", ";", -1), lambda p: strip(p))
    kv = F.transform(parts, lambda p: F.struct(F.lower(_first_word(p)).alias("k"),
                                               _after_first_word(p).alias("v")))
    stage = stage.withColumn("kv", F.when(F.col("verb") == "add", kv))
    verb, rest = F.col("verb"), F.col("rest")

    def last_of(key: str) -> Column:
        vals = F.filter("kv", lambda e: e["k"] == key)
        return blank_to_null(F.try_element_at(vals, F.lit(-1))["v"])

    addr_vals = F.filter("kv", lambda e: (e["k"] == "address") & (F.length(e["v"]) > 0))
    address = blank_to_null(F.array_join(F.transform(addr_vals, lambda e: e["v"]), " "))
    del_name = blank_to_null(strip(F.substring_index(rest, ";", 1)))
    del_bday = F.when(rest.contains(";"), blank_to_null(strip(
        F.regexp_extract(rest, "^[^;]*;([\\s\\S]*)$", 1))))
    q_field = F.lower(_first_word(rest))
    q_value = _after_first_word(rest)
    is_add, is_del = verb == "add", verb == "delete"
    is_query = (verb == "query") & q_field.isin(*QUERY_FIELDS)
    op = (F.when(is_add, "add").when(is_del, "delete").when(is_query, "query")
          .when(verb == "save", "save"))
    null = F.lit(None).cast("string")
    return stage.select(
        "seq", op.alias("op"),
        F.when(is_add, last_of("name")).when(is_del, del_name).otherwise(null).alias("name"),
        F.when(is_add, last_of("birthday")).when(is_del, del_bday).otherwise(null).alias("birthday"),
        F.when(is_add, last_of("phone")).otherwise(null).alias("phone"),
        F.when(is_add, last_of("email")).otherwise(null).alias("email"),
        F.when(is_add, address).otherwise(null).alias("address"),
        F.when(is_query, q_field).otherwise(null).alias("field"),
        F.when(is_query, q_value).otherwise(null).alias("value"),
    ).filter(F.col("op").isNotNull())


# --------------------------------------------------------------- validation

def validate(records: DataFrame, as_of=AS_OF) -> DataFrame:
    """Adds ``accepted`` and normalised birthday (date), phone, email and
    address; the raw name is kept.  Other columns pass through."""
    bday = normalize_date("birthday", as_of)
    accepted = is_valid_name("name") & bday.isNotNull()
    return (records.withColumn("accepted", accepted)
            .withColumn("birthday_raw", F.col("birthday"))
            .withColumn("birthday", bday)
            .withColumn("phone", normalize_phone("phone"))
            .withColumn("email", normalize_email("email"))
            .withColumn("address", normalize_address("address")))


def rejection_reason() -> Column:
    return F.when(~is_valid_name("name"), "name").otherwise("birthday")


# ------------------------------------------------------------------- events

def book_events(valid_blocks: DataFrame) -> DataFrame:
    """Accepted book records as add events of phase 0."""
    return valid_blocks.filter("accepted").select(
        F.lit(0).alias("phase"), F.col("position").alias("ord"), F.lit("add").alias("op"),
        *CONTACT_COLUMNS)


def command_events(parsed: DataFrame, as_of=AS_OF, adds: bool = True,
                   deletes: bool = True) -> DataFrame:
    """Valid adds and deletes of the parsed log as events of phase 1."""
    out = None
    if adds:
        a = validate(parsed.filter(F.col("op") == "add"), as_of).filter("accepted").select(
            F.lit(1).alias("phase"), F.col("seq").alias("ord"), F.lit("add").alias("op"),
            *CONTACT_COLUMNS)
        out = a
    if deletes:
        d = parsed.filter(F.col("op") == "delete")
        bday = normalize_date("birthday", as_of)
        d = d.filter(is_valid_name("name") & bday.isNotNull()).select(
            F.lit(1).alias("phase"), F.col("seq").alias("ord"), F.lit("delete").alias("op"),
            "name", bday.alias("birthday"), *[F.lit(None).cast("string").alias(c) for c in OPTIONAL])
        out = d if out is None else out.unionByName(d)
    return out


def snapshot_events(contacts: DataFrame) -> DataFrame:
    """A saved contact table as phase-0 add events (keys are unique)."""
    return contacts.select(F.lit(0).alias("phase"), F.lit(0).cast("long").alias("ord"),
                           F.lit("add").alias("op"), *CONTACT_COLUMNS)


def _keyed(events: DataFrame) -> DataFrame:
    return events.withColumn("lname", F.lower("name"))


def state_exprs(prefix: str = "") -> dict[str, Column]:
    """Latest-event maxima that determine a key's state."""
    is_add = F.col("op") == "add"
    out = {
        f"{prefix}last_add": F.when(is_add, F.struct("phase", "ord")),
        f"{prefix}last_del": F.when(F.col("op") == "delete", F.struct("phase", "ord")),
        f"{prefix}last_name": F.when(is_add, F.struct("phase", "ord", "name")),
    }
    for f in OPTIONAL:
        out[f"{prefix}last_{f}"] = F.when(is_add & F.col(f).isNotNull(), F.struct("phase", "ord", f))
    return out


def state_columns(prefix: str = "") -> list[Column]:
    """(present, name, phone, email, address) from the maxima."""
    add, dele = F.col(f"{prefix}last_add"), F.col(f"{prefix}last_del")
    present = add.isNotNull() & (dele.isNull() | (add > dele))

    def after_delete(c: Column) -> Column:
        pos = F.struct(c["phase"], c["ord"])
        return c.isNotNull() & (dele.isNull() | (pos > dele))

    cols = [present.alias("present"), F.col(f"{prefix}last_name")["name"].alias("name")]
    for f in OPTIONAL:
        c = F.col(f"{prefix}last_{f}")
        cols.append(F.when(after_delete(c), c[f]).alias(f))
    return cols


def replay(events: DataFrame) -> DataFrame:
    """Final contact table after all events, one row per present key."""
    keyed = _keyed(events)
    aggs = [F.max(e).alias(n) for n, e in state_exprs().items()]
    per_key = keyed.groupBy("lname", "birthday").agg(*aggs)
    return (per_key.select("birthday", *state_columns()).filter("present")
            .select(*CONTACT_COLUMNS))


# ---------------------------------------------------------------- history

def history(book: DataFrame, commands: DataFrame, width: int | None = None) -> DataFrame:
    """Every version of every contact, with the commands that began and ended it.

    ``book`` is the contact table before the log, ``commands`` the valid adds
    and deletes of ``command_events``.  Each command is held against its key's
    state just before it, which tells whether it changes anything.  The
    commands that do are then read backwards, so that each version finds the
    next of them, which ends it.  Both scans cut a key's log into buckets, so a
    contact with most of the commands is spread over many tasks."""
    kw = {} if width is None else {"width": width}
    keys = ["lname", "birthday"]
    events = _keyed(snapshot_events(book).unionByName(commands))
    known = prefix_max(events, keys, "phase", "ord", state_exprs("p_"), **kw).select(
        *keys, "phase", "ord", "op", F.col("name").alias("written"), *[F.col(f).alias(f"new_{f}") for f in OPTIONAL],
        *state_columns("p_"))
    state = {"name": F.col("written"), **{f: F.coalesce(f"new_{f}", f) for f in OPTIONAL}}
    differs = ~F.col("present")
    for column, value in state.items():
        differs = differs | ~value.eqNullSafe(F.col(column))
    effective = F.when(F.col("op") == "add", differs).otherwise(F.col("present"))
    turns = checkpoint(known.filter(effective).select(
        *keys, "op", (-F.col("phase")).alias("phase_back"), (-F.col("ord")).alias("back"),
        *[value.alias(column) for column, value in state.items()]))
    later = prefix_max(turns, keys, "phase_back", "back", {"next": F.struct("phase_back", "back", "op")}, **kw)
    return later.filter(F.col("op") == "add").select(
        *CONTACT_COLUMNS, F.when(F.col("phase_back") < 0, -F.col("back")).alias("valid_from"),
        (-F.col("next.back")).alias("valid_to"), F.col("next.op").alias("ended_by"))


def as_of(versions: DataFrame, seq: int) -> DataFrame:
    """The contact table after the command ``seq``, from the versions of ``history``."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= seq)
    lasts = F.col("valid_to").isNull() | (F.col("valid_to") > seq)
    return versions.filter(begun & lasts).select(*CONTACT_COLUMNS)


# ------------------------------------------------------------------ as-of

def unknown_deletes(events: DataFrame) -> DataFrame:
    """Delete events whose key is absent just before them."""
    keyed = _keyed(events)
    scanned = prefix_max(keyed, ["lname", "birthday"], "phase", "ord", state_exprs("p_"))
    dels = scanned.filter(F.col("op") == "delete").select(
        "ord", F.col("name").alias("written"), "birthday", *state_columns("p_"))
    return dels.filter(~F.col("present")).select(F.col("ord").alias("seq"),
                                                 F.col("written").alias("name"), "birthday")


def lookups(events: DataFrame, parsed: DataFrame, as_of=AS_OF) -> DataFrame:
    """Answer every query against the table as it stood before its seq.

    A query is only held against keys that had been added by then, and only
    events of keys that some query may find are replayed."""
    queries = parsed.filter(F.col("op") == "query").select("seq", "field", "value")
    # the events feed several branches below; materialise them once
    keyed = checkpoint(_keyed(events))
    adds = keyed.filter(F.col("op") == "add")
    first = F.min(F.struct("phase", "ord")).alias("first")
    keys = adds.groupBy("lname", "birthday").agg(first)
    phone_keys = adds.filter(F.col("phone").isNotNull()).groupBy("lname", "birthday", "phone").agg(first)
    known = (F.col("first.phase") == 0) | (F.col("first.ord") < F.col("seq"))
    q_name = queries.filter(F.col("field") == "name").withColumn("lname", F.lower(strip("value")))
    q_bday = queries.filter(F.col("field") == "birthday").withColumn("bd", normalize_date(strip("value"), as_of))
    q_phone = queries.filter(F.col("field") == "phone").withColumn("ph", normalize_phone(strip("value")))
    cands = (q_name.join(keys, "lname").filter(known).select("seq", "field", "value", "lname", "birthday")
             .unionByName(q_bday.join(keys, q_bday["bd"] == keys["birthday"]).filter(known)
                          .select("seq", "field", "value", "lname", "birthday"))
             .unionByName(q_phone.join(phone_keys, q_phone["ph"] == phone_keys["phone"]).filter(known)
                          .select("seq", "field", "value", "lname", "birthday").distinct()))
    cands = checkpoint(cands)
    keyed = keyed.join(cands.select("lname", "birthday").distinct(), ["lname", "birthday"], "left_semi")
    probes = cands.select("lname", "birthday", F.lit(1).alias("phase"), F.col("seq").alias("ord"),
                          F.lit("probe").alias("op"), F.lit(None).cast("string").alias("name"),
                          *[F.lit(None).cast("string").alias(c) for c in OPTIONAL],
                          "field", "value")
    ev = keyed.select("lname", "birthday", "phase", "ord", "op", "name", *OPTIONAL,
                      F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("value"))
    scanned = prefix_max(ev.unionByName(probes), ["lname", "birthday"], "phase", "ord", state_exprs("p_"))
    hits = (scanned.filter(F.col("op") == "probe")
            .select(F.col("ord").alias("seq"), "field", "value", "birthday", *state_columns("p_"))
            .filter("present"))
    hits = hits.filter((F.col("field") != "phone")
                       | (F.col("phone") == normalize_phone(strip("value"))))
    # sort keys: name lookups by birthday, birthday lookups by name, phone
    # lookups by name then birthday
    hits = (hits.withColumn("__k1", F.when(F.col("field") != "name", F.col("name")))
            .withColumn("__k2", F.when(F.col("field") != "birthday", F.col("birthday"))))
    ranked = row_number_within(hits, "seq", ["__k1", "__k2"], "match_rank").select(
        "seq", "field", "value", "match_rank", *CONTACT_COLUMNS)
    misses = queries.join(ranked.select("seq").distinct(), "seq", "left_anti").select(
        "seq", "field", "value", F.lit(None).cast("int").alias("match_rank"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("date").alias("birthday"),
        *[F.lit(None).cast("string").alias(c) for c in OPTIONAL])
    return ranked.unionByName(misses)


def export_blocks(contacts: DataFrame) -> DataFrame:
    """(name, birthday, block) with 'Name: ', 'Birthday: ' (dd-MM-yyyy),
    then 'Email: ', 'Phone: ', 'Address: ' lines when non-null, joined by CR LF."""
    lines = F.concat_ws("\r\n",
                        F.concat(F.lit("Name: "), "name"),
                        F.concat(F.lit("Birthday: "), F.date_format("birthday", "dd-MM-yyyy")),
                        F.concat(F.lit("Email: "), "email"),
                        F.concat(F.lit("Phone: "), "phone"),
                        F.concat(F.lit("Address: "), "address"))
    return contacts.select("name", "birthday", lines.alias("block"))
