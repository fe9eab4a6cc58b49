"""Small synthetic corpora and test helpers. All prose is generated from random syllables."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa

SYLLABLES = {
    "en": "th he in er an re on at en nd ing ou tion ly sh wh ea",
    "de": "sch ein ung ch ge ü ä keit ber ver zu ie tz pf au ß",
    "fr": "eau é è ou ai que ment re oi eux ç ê elle ier aire tre",
    "es": "ción os as ado ñ ll rr ez ja ue mente í ó co ga bo",
}
_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' internal columns, plus two that require quoting.
CONFLICTING_COLUMNS = """row kept keep_id group_size slice length lead content digest id_key node stays score
    class_id class_size size copies rate draw target source_key weight key line lines removed ids
    n_tokens tokenizer found shard rank count col a.b x-y""".split()


def prose(seed, n_words=80, lang="en"):
    """Generate sentences of synthetic words. The output is deterministic for given arguments."""
    rng = random.Random(f"{seed}{lang}")
    syllables = SYLLABLES[lang].split()
    text = ""
    for _ in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        word = word.title() if text[-2:] in ("", ". ", ".\n") else word
        text += word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
    return text.strip()


def replace_random_words(text, n_edits, seed):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(1000)}"
    return " ".join(words)


def frame(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(docs):
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column containing its own name."""
    return docs.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def make_edge_case_rows():
    """Return rows with nulls in every column, empty and very long texts, ties and a duplicate."""
    return [
        (9001, None, "en", "web"),
        (9002, "", None, "web"),
        (9003, " \n\t ", "en", None),
        (None, prose("no id"), "en", "web"),
        (9004, prose("twice"), "en", "books"),
        (9004, prose("twice"), "en", "books"),
        (9005, prose("long", 60_000), "en", "books"),
        (9006, "Ünï 😀 中文\r\n\x00", None, None),
        (None, None, None, None),
    ]


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a Counter for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def find_similar_pairs(sets, threshold):
    """Yield the index pairs of all sets with a Jaccard similarity of at least ``threshold``."""
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap / (len(left) + len(right) - overlap) >= threshold:
            yield i, j


def components(n_nodes, edges):
    """Return the connected component of each node as a set."""
    groups = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            for node in merged:
                groups[node] = merged
    return groups
