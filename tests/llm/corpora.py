"""Small test corpora. All texts are synthetic, including the deliberately malformed ones."""

import random
import re
from collections.abc import Iterable

from stayscore.runtime.frames import create_local_dataframe

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "row_key score spans size draw kept component_id contaminated item_id n_words lang_pred"
    " bucket seed label start threshold rule"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_words(
    rng: random.Random, count: int, vocab_size: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"x{rng.getrandbits(40)}" if n in edit_positions else word
        for n, word in enumerate(words)
    ]


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows covering null, blank and very long texts, exact duplicates, a duplicate ID and null IDs."""
    rng = random.Random(first_id)
    duplicate_text = " ".join(generate_words(rng, 70))
    null_id_text = " ".join(generate_words(rng, 70))
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "\xa0 caf\xe9 \x00 \U0001f600\x1c\x85",
        "z" * 100_000,
        " ".join(generate_words(rng, 40_000)),
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 10, duplicate_text)] * 2,
        (first_id + 10, " ".join(generate_words(rng, 60))),
        *[(None, null_id_text)] * 2,
        (None, None),
    ]


def documents(spark, rows: Iterable[tuple], schema: str = "doc_id bigint, text string"):
    """Create a two-partition DataFrame with an extra column for each name in CONFLICTING_COLUMNS."""
    extra_cols = (f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    return (
        create_local_dataframe(spark, rows, schema)
        .repartition(2)
        .selectExpr("*", *extra_cols)
    )


def label_connected_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


def sort_rows(rows: Iterable) -> list[tuple]:
    """Convert rows to tuples and sort them in a null-safe order for comparison."""
    return sorted(map(tuple, rows), key=repr)
