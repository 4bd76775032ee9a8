"""Small synthetic corpora for the tests."""

import random

from patchgauge.session import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 ?!",
    "naïve café 你好 🙂",
    "a\x00b \x0b\x0c c d",
    "a" * 300,
    "ab " * 200,
]


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text) pairs, or from plain texts with their index as the ID."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_local_dataframe(spark, pairs, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(docs_df, *column_names):
    return docs_df.selectExpr("*", *(f"'clash' AS `{name}`" for name in column_names))


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    """Generate random words with a long-tailed frequency distribution."""
    return [number_to_word(int(vocabulary ** rng.random())) for _ in range(num_words)]


def number_to_word(number: int) -> str:
    syllables = ["ka", "lo", "mi", "ne", "su", "tra", "vel", "dor", "pin", "est"]
    return "".join(syllables[int(digit)] for digit in str(number))


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random positions replaced by new words."""
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = number_to_word(rng.randrange(10**6, 10**7))
    return edited_words


def make_corpus_with_duplicates(seed: int) -> list[tuple[int, str | None]]:
    """Build a corpus with random IDs: exact and near duplicates, boilerplate, in-document repeats and edge cases."""
    rng = random.Random(seed)
    boilerplate = generate_words(rng, 45)
    originals = [generate_words(rng, rng.randrange(1, 150)) for _ in range(25)]
    texts = [*originals, *rng.choices(originals, k=8), originals[0] * 3]
    texts += [
        replace_random_words(rng, words, 1 + len(words) // 40)
        for words in rng.choices(originals, k=15)
    ]
    texts += [
        generate_words(rng, rng.randrange(9))
        + boilerplate[rng.randrange(9) :]
        + generate_words(rng, 5)
        for _ in range(40)
    ]
    texts = (
        [rng.choice([" ", " ", "\n", " é "]).join(words) for words in texts]
        + 2 * EDGE_CASE_TEXTS
        + ["a" * 77]
    )
    return list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))


def with_null_and_duplicate_ids(rows):
    """Give a third of the rows a null ID and another third a shared ID, then append many copies of some rows."""
    reassigned_rows = [
        ((None, 7, doc_id)[index % 3], text)
        for index, (doc_id, text) in enumerate(rows)
    ]
    return reassigned_rows + 20 * reassigned_rows[24:36]


def smallest_reachable(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
