"""Builders for small test corpora. All texts, addresses, numbers and credentials are synthetic."""

import random

import pyarrow as pa

SYLLABLES = "ka lo mi nu pe ra so ti vu ze bé dö ñi".split()
# Column names used internally by the operators, included to test for name collisions.
CONFLICTING_COLUMNS = (
    "row place digest doc spans length start end term position findings measured kept part number rank node source "
    "offset words trains block key payload text_hash n_words class_id sieve_cell"
).split()


def words(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(num_words: int, seed: int = 0) -> str:
    return " ".join(words(num_words, seed))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(tokens)), num_replacements):
        tokens[position] = f"changed{seed}x{position}"
    return " ".join(tokens)


def make_corpus_df(spark, rows, num_partitions: int = 3, id_name: str = "doc_id"):
    """Create a DataFrame from (id, text) pairs, with extra columns whose names collide with internal ones."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {id_name: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    extra_columns = {
        name: pa.array(["extra", None] * len(ids), pa.string())[: len(ids)]
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        num_partitions
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int, str | None]]:
    """Build rows with null, empty, blank, tiny, repetitive, unspaced, non-ASCII and very long text, plus a duplicate."""
    texts = [
        None,
        "",
        " \n\t ",
        "one",
        "ab " * 400,
        "x" * 5000,
        "İÉ ß 😀\u00a0日本語 \x00 \r\n" * 30,
        make_text(30_000, 999),
    ]
    rows = list(enumerate([*texts, make_text(80, 998)], first_id))
    return [*rows, rows[-1]]


def sort_rows(rows) -> list[tuple]:
    """Sort rows deterministically so that two results can be compared, including duplicates."""
    return sorted((tuple(row) for row in rows), key=repr)
