import random

from meldkamer.llm.boilerplate import without_shared_lines
from tests.llm.corpus import prose

SCHEMA = "doc_id long, text string, source string, n_removed string, line string"


def has_near_copy(row, rows):
    def runs(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    own = runs(row[1])
    return any(other[0] not in (None, row[0]) and len(own & runs(other[1])) >= 0.8 * len(own | runs(other[1])) for other in rows)


def brute_force(rows, least):
    sites = {}
    for _, text, site, *_ in rows:
        for line in (text or "").split("\n"):
            if line.strip(" \t\r\f\v"):
                sites.setdefault(line.strip(" \t\r\f\v"), set()).add(site or "")
    shared = {line for line, found in sites.items() if len(found) >= least}
    out = {}
    for row in rows:
        i, text = row[:2]
        lines = (text or "").split("\n")
        left = [line for line in lines if line.strip(" \t\r\f\v") not in shared]
        new = "\n".join(left)
        changes = i is not None and len(left) < len(lines) and (len(new) * 2 > len(text) or not has_near_copy(row, rows))
        out[i] = (new, len(lines) - len(left)) if changes else (text, 0)
    return out


def test_lines_on_many_sites_go(spark):
    rng = random.Random(4)
    common = [f"  Notice {k}" if k % 2 else f"Notice {k}\t" for k in range(30)]
    rows = []
    for i in range(400):
        lines = [prose(i * 10 + k, 12) for k in range(4)] + rng.sample(common, 3) + ["", " "]
        rng.shuffle(lines)
        # Low-numbered notices appear on few sites, others on up to 40.
        lines = [x for x in lines if "Notice" not in x or i % 40 <= int(x.split()[1]) * 1.4]
        rows.append((i, "\n".join(lines), f"site{i % 40}", "x", "y"))
    copy = "\n".join(prose(9000 + k, 10) for k in range(5))
    rows += [(1000 + k, copy, f"site{k}", "x", "y") for k in range(20)]  # copies stay whole
    rows += [(2000, None, "site1", "x", "y"), (2001, "", None, "x", "y"), (2002, "Notice 28", "site1", "x", "y"), (None, "Notice 28\n" + prose(1, 9), None, "x", "y")]
    got = without_shared_lines(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "text", "source", "line", "n_removed"]
    assert {r.doc_id: (r.text, r.n_removed) for r in got.collect()} == brute_force(rows, 10)
    assert got.where("n_removed > 0").count() > 100


def test_pages_with_little_text_of_their_own_lose_shared_lines(spark):
    menu = "\n".join(prose(500 + k, 12) for k in range(4))
    rows = [(k, f"{menu}\n{prose(k, 15)}", f"site{k}", "x", "y") for k in range(12)]
    rows += [(100 + k, f"{menu}\n{prose(77, 8)}", f"site{k}", "x", "y") for k in range(2)]  # copies of each other
    got = {r.doc_id: (r.text, r.n_removed) for r in without_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows, 10)
    assert all(got[k] == (prose(k, 15), 4) for k in range(12)) and got[100] == (rows[12][1], 0)


def test_empty_table(spark):
    assert without_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_columns_named_like_those_it_works_with(spark):
    names = "has_near_copy, lines_that_stay, shorter_text, shared_lines_found, doc"
    rows = [(i, f"{prose(i, 30)}\nAll rights reserved", f"s{i}", *"abcde") for i in range(12)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, source string, {names.replace(',', ' string,')} string")
    got = without_shared_lines(docs)
    assert got.columns == [*docs.columns, "n_removed"]
    assert {tuple(r) for r in got.collect()} == {(i, text.split("\n")[0], *rest, 1) for i, text, *rest in rows}
