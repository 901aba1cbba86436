import datetime as dt

import pytest
from pyspark.sql import functions as F

from orchard.functions import contacts as fc
from orchard.operators import contacts as K
from orchard.plans import contacts as P
from tests.conftest import rows_of


def test_field_rules(spark):
    df = spark.createDataFrame(
        [("1-2-1990", "0412", "ann@example.com", "1 Main St, NSW 2000"),
         ("31-02-1990", "000", "a@b", "2 High St, VIC 3000"),
         ("01-01-2024", "12x", "x@[1.2.3.4]", "NSW, nsw 12 34"),
         ("1-2-90", None, "bad", "Rd, NSW , NSW 2000"),
         ("01-02-1990 junk", "0", None, None)],
        "b string, p string, e string, a string")
    got = df.select(fc.normalize_date("b").alias("b"), fc.normalize_phone("p").alias("p"),
                    fc.normalize_email("e").alias("e"), fc.normalize_address("a").alias("a")).collect()
    assert [r.b for r in got] == [dt.date(1990, 2, 1), None, None, None, None]
    assert [r.p for r in got] == ["412", "0", None, None, "0"]
    assert [r.e for r in got] == ["ann@example.com", None, "x@[1.2.3.4]", None, None]
    assert [r.a for r in got] == ["1 Main St, NSW 2000", None, "NSW, nsw 12 34", None, None]


def test_blocks(spark):
    # made-up contact file lines
    lines = ["name Ann Lee", "birthday 1-2-1990", "Sydney NSW", "address 1 Main St,", "",
             "  ", "NAME Bo", "name Bo Ng", "phone", "", "email x@y.com"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = rows_of(K.blocks_of(df))
    assert got == sorted([
        (0, "Ann Lee", "1-2-1990", None, None, "Sydney NSW 1 Main St,"),
        (6, "Bo Ng", None, None, None, None),
        (10, None, None, None, "x@y.com", None)], key=repr)
    # tiny buckets exercise the carry between buckets
    assert rows_of(K.blocks_of(df, width=2)) == got


def test_parse(spark):
    # made-up command lines
    cmds = ["add name Ann; birthday 1-2-1990; address 1 St; address NSW 2000", "  DELETE Ann Lee ; 1-2-1990",
            "query phone 0412 ", "query email x", "sav", "save", ""]
    df = spark.createDataFrame(list(enumerate(cmds)), "seq long, line string")
    got = {r.seq: r for r in K.parse_commands(df).collect()}
    assert set(got) == {0, 1, 2, 5}
    assert (got[0].op, got[0].name, got[0].birthday, got[0].address) == ("add", "Ann", "1-2-1990", "1 St NSW 2000")
    assert (got[1].op, got[1].name, got[1].birthday) == ("delete", "Ann Lee", "1-2-1990")
    assert (got[2].field, got[2].value) == ("phone", "0412")


def test_worked_example(spark):
    lines = ["name Ann Lee", "birthday 1-2-1990", "phone 0412", "email bad", "address 1 Main St, NSW 2000", "",
             "name R2 D2", "birthday 01-01-1977", "", "name Bo Ng", "birthday 31-02-1990", "",
             "name Cy Ho", "birthday 03-04-1985", "phone 555"]
    cmds = ["add name ANN LEE; birthday 01-02-1990; phone 12x; email ann@example.com; address 2 High St, VIC 3000",
            "delete cy ho; 3-4-1985", "add name Cy Ho; birthday 03-04-1985; email cy@example.com",
            "query phone 0412", "query phone 555"]
    book = K.validate(K.blocks_of(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")))
    parsed = K.parse_commands(spark.createDataFrame([(i + 1, c) for i, c in enumerate(cmds)], "seq long, line string"))
    events = K.book_events(book).unionByName(K.command_events(parsed))
    got = rows_of(K.replay(events))
    assert got == sorted([("ANN LEE", dt.date(1990, 2, 1), "412", "ann@example.com", "1 Main St, NSW 2000"),
                          ("Cy Ho", dt.date(1985, 4, 3), None, "cy@example.com", None)], key=repr)
    look = {(r.seq, r.match_rank): r.name for r in K.lookups(events, parsed).collect()}
    assert look == {(4, 1): "ANN LEE", (5, None): None}


def sequential(events, stop=None):
    """Plain replay in log order (the behaviour the aggregation must match)."""
    table, unknown, states = {}, [], {}
    for e in sorted(events, key=lambda e: (e["phase"], e["ord"])):
        key = (e["name"].lower(), e["birthday"])
        if e["op"] == "delete":
            if key not in table:
                unknown.append(e["ord"])
            table.pop(key, None)
        else:
            old = table.get(key, {})
            rec = {"name": e["name"]}
            for f in ("phone", "email", "address"):
                rec[f] = e[f] if e[f] is not None else old.get(f)
            table[key] = rec
    return table, unknown


@pytest.fixture(scope="module")
def replayed(spark, sf001):
    ev = P.contact_events(spark, sf001)
    rows = [r.asDict() for r in ev.collect()]
    return ev, rows


def test_replay_matches_sequential(spark, sf001, replayed):
    _, rows = replayed
    table, unknown = sequential(rows)
    want = sorted(((r["name"], k[1], r["phone"], r["email"], r["address"]) for k, r in table.items()), key=repr)
    assert rows_of(P.maintain_contacts(spark, sf001)) == want
    got_unknown = sorted(r.seq for r in P.contacts_unknown_deletes(spark, sf001).collect())
    assert got_unknown == sorted(unknown)


def test_lookups_match_sequential(spark, sf001, replayed):
    _, rows = replayed
    parsed = P.parse_contact_commands(spark, sf001).filter("op = 'query'").collect()
    got = {}
    for r in P.contact_lookup_results(spark, sf001).collect():
        got.setdefault(r.seq, []).append((r.match_rank, r.name, r.birthday))
    for q in parsed[:60]:
        table, _ = sequential([e for e in rows if e["phase"] == 0 or e["ord"] < q.seq])
        v = q.value.strip()
        if q.field == "name":
            m = sorted((k[1], rec["name"]) for k, rec in table.items() if k[0] == v.lower())
            want = [(i + 1, n, b) for i, (b, n) in enumerate(m)]
        elif q.field == "birthday":
            d = spark.createDataFrame([(v,)], "v string").select(fc.normalize_date("v")).first()[0]
            m = sorted((rec["name"], k[1]) for k, rec in table.items() if d is not None and k[1] == d)
            want = [(i + 1, n, b) for i, (n, b) in enumerate(m)]
        else:
            p = v.lstrip("0") or ("0" if v.isdigit() else "")
            p = p if v.isdigit() else None
            m = sorted((rec["name"], k[1]) for k, rec in table.items() if p is not None and rec["phone"] == p)
            want = [(i + 1, n, b) for i, (n, b) in enumerate(m)]
        assert sorted(got[q.seq], key=repr) == (sorted(want, key=repr) or [(None, None, None)])


def test_snapshot_resume(spark, sf001):
    seqs = sorted(r.seq for r in spark.read.parquet(f"{sf001}/contact_commands.parquet").collect())
    median = seqs[(len(seqs) + 1) // 2 - 1]
    assert P.median_seq(spark.read.parquet(f"{sf001}/contact_commands.parquet")) == median
    snap = P.contact_snapshot_as_of(spark, sf001)
    rest = P.parse_contact_commands(spark, sf001).filter(F.col("seq") > median)
    resumed = P.resume_from_snapshot(snap, rest)
    assert rows_of(resumed) == rows_of(P.maintain_contacts(spark, sf001))


def test_read_raw_contact_file(spark, tmp_path):
    # made-up contact file with CR LF line ends
    path = tmp_path / "book.txt"
    path.write_bytes(b"name Ann Lee\r\nbirthday 1-2-1990\r\n\r\nname Bo Ng\r\nbirthday 2-3-1980\r\n")
    from orchard.sources.text import read_lines
    got = K.blocks_of(read_lines(spark, str(path))).collect()
    assert sorted((r.name, r.birthday) for r in got) == [("Ann Lee", "1-2-1990"), ("Bo Ng", "2-3-1980")]


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_row_number_within_matches_sort(spark, parts):
    import random
    from orchard.operators.ordered import row_number_within
    rnd = random.Random(11)
    # one hot group holding most rows, plus small ones and null keys
    rows = [(0 if rnd.random() < 0.7 else rnd.randint(1, 5), rnd.choice([None, "a", "b", "c"]), i)
            for i in range(400)]
    df = spark.createDataFrame(rows, "g int, k string, u int")
    got = {(r.g, r.u): r.rank for r in row_number_within(df, "g", ["k", "u"], partitions=parts).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: ((r[1] is not None, r[1] or ""), r[2]))
        for i, r in enumerate(mine):
            want[(g, r[2])] = i + 1
    assert got == want


@pytest.mark.parametrize("name", ["contact_book_blocks", "validate_contacts", "parse_contact_commands"])
def test_matches_result_sql(spark, sf001, name):
    from tests.conftest import duck_rows
    sql = getattr(P, name.upper() + "_SQL")
    tables = ["contact_book_lines", "contact_commands"]
    assert rows_of(getattr(P, name)(spark, sf001)) == duck_rows(sf001, sql, tables)


def sequential_versions(events):
    """Plain replay that notes when each contact's state began and ended."""
    current, closed = {}, []
    for e in sorted(events, key=lambda e: (e["phase"], e["ord"])):
        key, seq = (e["name"].lower(), e["birthday"]), e["ord"] if e["phase"] else None
        old = current.get(key)
        if e["op"] == "delete":
            new = None
        else:
            new = (e["name"], *(e[f] if e[f] is not None else old and old[0][i + 1]
                                for i, f in enumerate(("phone", "email", "address"))))
            if old and old[0] == new:
                continue
        if old and seq is not None:  # records of the book replace each other without a trace
            closed.append((key, *old, seq, e["op"]))
        current.pop(key, None)
        if new:
            current[key] = new, seq
    return closed + [(key, *old, None, None) for key, old in current.items()]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_history_matches_sequential_and_snapshots(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    versions = P.contact_history(spark, root)
    got = rows_of(versions)
    want = [(state[0], key[1], *state[1:], start, end, by)
            for key, state, start, end, by in sequential_versions([r.asDict() for r in P.contact_events(spark, root).collect()])]
    assert got == sorted(want, key=repr)
    assert rows_of(versions.filter("valid_to IS NULL").select(*K.CONTACT_COLUMNS)) == rows_of(P.maintain_contacts(spark, root))
    middle = P.median_seq(spark.read.parquet(f"{root}/contact_commands.parquet"))
    assert rows_of(K.as_of(versions, middle)) == rows_of(P.contact_snapshot_as_of(spark, root))


def test_history_of_one_busy_contact(spark):
    # made up: one contact with nearly all commands, cut into buckets of ten
    cmds = [f"add name Ann; birthday 1-2-1990; phone {1 + i // 3 % 2}" if i % 7 else "delete ann; 1-2-1990" for i in range(100)]
    cmds[50] = "add name Bo; birthday 1-2-1990"
    parsed = K.parse_commands(spark.createDataFrame(list(enumerate(cmds)), "seq long, line string"))
    events = K.command_events(parsed)
    got = rows_of(K.history(K.replay(events.limit(0)), events, width=10))
    want = [(s[0], k[1], *s[1:], a, b, by) for k, s, a, b, by in sequential_versions([r.asDict() for r in events.collect()])]
    assert got == sorted(want, key=repr) and len(got) > 30


def test_emails(spark):
    good = ["a@b.co", "A.b!#$%&'*+/=?^_`{|}~-9@x-1.example.ORG", "a@[1.22.333.4]", "a@-.aa"]
    bad = [None, "", "@b.co", "a@", "a@b", "a@b.c", "a@b.c1", "a@b..co", "a@.co", "a@b.co.", "a@@b.co", "a@b@c.de", "a b@c.de", "é@b.co",
           "a@[1.2.3]", "a@[1.2.3.4444]", "a@[1.2.3.]", "a@1.2.3.4", "a@[", "a@[]", "a@b_c.de", "a@b.co\n"]
    df = spark.createDataFrame([(e,) for e in good + bad], "e string")
    assert [r[0] for r in df.select(fc.normalize_email("e")).collect()] == good + [None] * len(bad)
