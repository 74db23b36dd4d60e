"""Helpers for building small synthetic test corpora."""

import random

from meterhouse.operators.staging import create_local_dataframe

SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ni ta to ra ri".split(),
    "bb": "sch ein ber ung ach lich ver ös tz en".split(),
    "cc": "eau oi que é ment lle eux ç ier ou".split(),
    "zz": "zyx wqy jx xyz qz ywj qqx".split(),
}

# Column names that operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "doc_key",
    "node",
    "root",
    "score",
    "row",
    "key",
    "part",
    "line_numbers",
    "lot",
    "address",
    "evidence",
    "word",
    "count",
    "n_lines",
    "token_ids",
    "pseudonyms",
    "copies",
    "_salt",
    "a.b",
)


def generate_text(seed, num_words: int = 60, language: str = "aa") -> str:
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return rows with null, empty and very long texts, null and reused IDs, and a duplicate."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\n "),
        (9004, "12 + 34 = 46"),
        (9005, "ÉA Ünï çode 漢字 \U0001f600 İ\x00x\x1c\x85y"),
        (9006, generate_text("long", 30_000)),
        (9007, "k" * 70_000),
        (9008, generate_text("twice")),
        (9008, generate_text("twice")),
        (9009, generate_text("one")),
        (9009, generate_text("other")),
        (None, generate_text("nameless")),
        (None, None),
        (-5, "Ka"),
    ]


def documents(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def find_connected_components(adjacency) -> list[set[int]]:
    """Return the connected components of a symmetric adjacency matrix, ordered by lowest index."""
    components = []
    unvisited = set(range(len(adjacency)))
    while unvisited:
        component, frontier = set(), {min(unvisited)}
        while frontier:
            component |= frontier
            frontier = (
                set(adjacency[sorted(frontier)].any(axis=0).nonzero()[0].tolist())
                - component
            )
        components.append(component)
        unvisited -= component
    return components
