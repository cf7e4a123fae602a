"""Plain Python versions of what the operators compute, for small tables."""

import re
import string

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile("[^\x20\x09-\x0D]+")
# Invented texts with repeated rows and ids, nulls, blanks and shared passages.
PASSAGE = " ".join(f"w{i}" for i in range(30))
DOCS = [
    (1, f"start {PASSAGE} end"), (2, f"Other\nopening  {PASSAGE.upper()} closing"), (3, f"third {PASSAGE} tail"),
    (4, None), (5, ""), (6, " \n\t"), (7, "just three words"), (8, "Just THREE words"), (9, "x"),
    (10, f"{PASSAGE} {PASSAGE}"), (11, f"start {PASSAGE} end"), (11, f"start {PASSAGE} end"),
    (12, " ".join(f"é{i}, z" for i in range(20))), (12, "same id, other text"), (None, f"null id {PASSAGE}"),
    (13, "y " * 5000), (14, f"{PASSAGE} plus"),
]


def docs_table(spark, extra=""):
    """The documents with further columns whose names the operators use themselves."""
    rows = spark.createDataFrame(DOCS, "doc_id long, text string")
    return rows.selectExpr("*", "'a' as part", "'b' as bucket", "'c' as n_words", "'d' as key", "'e' as node")


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def groups(links, ids):
    """Least id reachable from each position, over links between positions."""
    root = list(range(len(ids)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[find(a)] = find(b)
    least = {}
    for k, i in enumerate(ids):
        own = least.get(find(k))
        least[find(k)] = i if own is None else own if i is None else min(own, i)
    return [least[find(k)] for k in range(len(ids))]
