"""Test data mixing against hand-computed targets and for consistent blocks, texts and counts."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, explode, expr, lit

from invoicemill.llm.mixing import Mix, permute_index, with_token_counts
from tests.llm.corpora import (
    conflicting_columns_preserved,
    with_conflicting_columns,
    words,
)

SCHEMA = "doc_id long, source string, text string"
BLOCK, SHARD = 16, 40


def make_numbered_document(doc_id, source, num_words: int) -> tuple:
    return (
        doc_id,
        source,
        "\n" + "".join(f"{source}.{doc_id}.{n}  " for n in range(num_words)),
    )


# In code point order, the sources have 100, 2,000, 0, 1,500 and 400 words, weighted 5, 2, 1, 5, 2.
ROWS = [make_numbered_document(n, "B", 25) for n in (1, 1, 2, None)] + [
    make_numbered_document(3, "a", 1_000)
]
ROWS += [make_numbered_document(10 + n, "a", 20) for n in range(50)] + [
    (4, "empty", None),
    (5, "empty", " "),
]
ROWS += [make_numbered_document(100 + n, "é", 50) for n in range(30)] + [
    make_numbered_document(6, None, 400)
]
# With a 6,000-word budget, all sources except "a" are capped at twice their size; "a" gets the rest.
TARGETS = {"B": 200, "a": 2_000, "empty": 0, "é": 3_000, None: 800}


def draw(spark, rows=ROWS, weights=(5, 2, 1), partitions=2, **options) -> Mix:
    input_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "size", "taken"
    )
    counted_df = with_token_counts(input_df.repartition(partitions))
    return Mix.draw(
        counted_df, weights, block_tokens=BLOCK, shard_blocks=SHARD, **options
    )


def sum_by_source(pairs) -> dict:
    totals = defaultdict(int)
    for source, count in pairs:
        totals[source] += count
    return totals


def test_permute_index_is_bijective_and_varies_by_key(spark):
    counts = explode(lit([1, 2, 7, 64, 101])).alias("count")
    indices_df = spark.range(202).select("id", counts).filter("id < 2 * count")
    key = expr("id div count")
    index = col("id") % col("count")
    permutations = defaultdict(list)
    for count, epoch, _, permuted_index in sorted(
        indices_df.select(
            "count", key, index, permute_index(index, col("count"), key)
        ).collect()
    ):
        permutations[count, epoch].append(permuted_index)
    assert all(
        sorted(order) == list(range(count))
        for (count, _), order in permutations.items()
    )
    assert list(range(101)) != permutations[101, 0] != permutations[101, 1]


def test_redistributes_excess_budget_without_python_udfs(spark, as_if_large, capsys):
    mix = draw(spark)
    allocations = mix.taken().collect()
    assert len(allocations) == len(ROWS) and conflicting_columns_preserved(allocations)
    assert {row.source: row.target for row in allocations} == pytest.approx(TARGETS)
    assert sum_by_source((row.source, row.taken) for row in allocations) == TARGETS
    assert all(
        row.size == len(words(row.text)) and row.taken <= 2 * row.size
        for row in allocations
    )
    mix.blocks().explain()
    assert "Python" not in capsys.readouterr().out


def test_mix_outputs_are_consistent_and_deterministic(spark):
    weights = {"a": 1, "é": 2, None: 0.1}
    mix = draw(spark, weights=weights, budget=0.775)
    sampled_counts = {
        row.doc_id: row.taken for row in mix.taken().collect() if row.taken
    }
    blocks = mix.blocks().collect()
    texts = mix.texts().collect()
    tokens_per_source = sum_by_source(
        (block.source, len(block.tokens)) for block in blocks
    )
    assert tokens_per_source == {"a": 1_000, "é": 2_000, None: 100}
    assert (
        sum_by_source((row.doc_id, len(words(row.text))) for row in texts)
        == sampled_counts
    )
    token_counts = Counter(token for block in blocks for token in block.tokens)
    assert token_counts == Counter(token for row in texts for token in row.text.split())
    assert Counter(n for token, n in token_counts.items() if token[0] == "é") == {
        1: 1_000,
        2: 500,
    }
    assert sum(len(block.tokens) != BLOCK for block in blocks) == 4
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    first_shard = Counter(block.source for block in blocks if block.shard == 0)
    assert first_shard.total() == SHARD and first_shard["é"] > first_shard["a"] > 0
    original_texts = {doc_id: text for doc_id, _, text in ROWS}
    first_epoch_rows = [row for row in texts if (row.source, row.epoch) == ("é", 0)]
    assert len(first_epoch_rows) == 30 and all(
        row.text == original_texts[row.doc_id] for row in first_epoch_rows
    )

    reordered_mix = draw(spark, ROWS[::-1], weights, partitions=5, budget=0.775)
    assert sorted(reordered_mix.blocks().collect()) == sorted(blocks)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_empty_input_produces_empty_mix(spark, rows):
    mix = draw(spark, rows)
    assert [(row.target, row.taken) for row in mix.taken().collect()] == [(0, 0)] * len(
        rows
    )
    assert mix.texts().isEmpty()
