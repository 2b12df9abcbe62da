import hashlib
import re

from campuslens.llm.decontamination import contamination_report, find_passages, remove_passages


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(text, windows):
    """Words, indexes of hit words and items, by looking up every run of words."""
    words, hit, found = words_of(text), set(), set()
    for size in {len(w) for w in windows}:
        for i in range(len(words) - size + 1):
            if items := windows.get(tuple(words[i:i + size])):
                hit |= set(range(i, i + size))
                found |= items
    return len(words), hit, found


def windows_of(items, size=10):
    out = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - size + 1)) if words and item is not None else ():
            out.setdefault(tuple(words[i:i + size]), set()).add(item)
    return out


def check(got, rows, items):
    windows = windows_of(items)
    for r, (_, text) in zip(sorted(got, key=lambda r: r.n), rows, strict=True):
        n_words, hit, found = brute_force(text, windows)
        assert r.passages.n_words == n_words and set(r.passages["items"]) == found
        assert {i for s in r.passages.spans for i in range(s.first, s.last + 1)} == hit


def test_odd_rows(spark):
    long = "a b c d e f g h i j k l m n"
    items = [(1, long), (2, "x " + long), (3, "Short item"), (4, None), (5, " .. "), (None, "null id"),
             (6, "a a a a a a a a a a a a"), (3, "another text of a repeated id"), (7, "b c d")]
    texts = [None, "", long, "z " + long.upper().replace(" ", ", ") + " z", "a b c d e f g h i", "short ITEM short-item",
             "a " * 50_000, "x a b c d e f g h i j q b c d e f g h i j k", "null id", "e f g h i j k l m n o", long + " " + long]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "n long, text string").selectExpr("*", "1 as passages", "'c' as items")
    table = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    check(find_passages(docs, table).collect(), rows, items)
    check(find_passages(docs, table, block_bytes=30).collect(), rows, items)
    assert find_passages(docs.limit(0), table).count() == 0
    assert all(not r.passages.spans for r in find_passages(docs, table.limit(0)).collect())


def test_passages_are_cut_or_their_documents_removed(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Été: {item.upper()}! and more words than the passage itself has, by far, yes"),
                                  (2, item), (3, "clean"), (4, None)], "doc_id long, text string")
    table = spark.createDataFrame([(1, item)], "item_id long, text string")
    cut = {r.doc_id: r.text for r in remove_passages(docs, table, 0.5).collect()}
    assert cut == {1: "Été: ! and more words than the passage itself has, by far, yes", 3: "clean", 4: None}
    assert sorted(r.doc_id for r in remove_passages(docs, table, 0).collect()) == [3, 4]


def test_whole_table(spark, sf001):
    read = lambda name, key: sorted(map(tuple, spark.read.parquet(f"{sf001}/{name}.parquet").select(key, "text").collect()))
    windows, want = windows_of(read("benchmark", "item_id")), []
    for i, text in read("documents", "doc_id"):
        n, hit, found = brute_force(text, windows)
        want.append((i, n, len(hit), len(found), hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest(), bool(hit)))
    assert sorted(map(tuple, contamination_report(spark, sf001).collect())) == want
    assert any(w[-1] for w in want)
