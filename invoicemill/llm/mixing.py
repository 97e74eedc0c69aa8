"""Mix sources to target weights in fixed-size token blocks, without running Python on executors.

1. Each source gets a token target: its weighted share of the budget, capped at a number of epochs.
2. Each source's documents are concatenated in pseudorandom order and split into blocks.
3. Each output shard samples its per-source block counts from a multinomial distribution.
   Sampling from a source stops at its target, and any shortfall goes into trailing shards.
4. A source's n-th draw takes the n-th block of a pseudorandom permutation that changes every
   epoch, so blocks are sampled without replacement within an epoch.

Tokens are words delimited by ASCII whitespace. All randomness is hash-based, so reruns and task
retries produce the same mix.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from invoicemill.functions import ColumnOrName
from invoicemill.llm.tasks import pack_rows, unpack_rows, text_or_empty
from invoicemill.operators.running import (
    count_before,
    sum_before,
    with_running_aggregates,
)
from invoicemill.operators.skew import HotKeys, salted_join
from invoicemill.session import write_scratch_table, get_shuffle_partitions

Weights = Mapping[str | None, float] | Sequence[float]

_WORD = r"[^\x20\x09-\x0D]+"
# The first match includes leading whitespace, so concatenating the matches reproduces the text.
_SPACED_WORD = r"\G[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"
_PERMUTATION_STEPS = 24
_TICKETS_PER_GROUP = 1_024


def with_token_counts(documents: DataFrame) -> DataFrame:
    """Add a `size` column with the text's token count (0 for null text)."""
    return documents.withColumn(
        "size", regexp_count(text_or_empty(), lit(_WORD)).cast("long")
    )


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of `[0, count)` determined by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table.
    """

    def apply_round(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), count) - position, count)
        should_swap = xxhash64(key, round_number, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_PERMUTATION_STEPS)), index.cast("long"), apply_round
    )


@dataclass(frozen=True, eq=False)
class Mix:
    """A sampled data mixture.

    `documents` holds each input `row` with its `number`, `origin` (its source) and `size`.
    `sources` holds each origin's `source_size`, `weight` and `target`. `segments` maps document
    token ranges (`start`, `length`) to output positions (`shard`, `slot`, `offset`).
    """

    documents: DataFrame
    sources: DataFrame
    segments: DataFrame

    @classmethod
    def draw(
        cls,
        df: DataFrame,
        weights: Weights,
        budget: float = 1.5,
        max_epochs: float = 2,
        block_tokens: int = 1_024,
        shard_blocks: int = 1_024,
        seed: int = 0,
    ) -> "Mix":
        """Sample a mix of documents with `doc_id`, `source` and `size` (from `with_token_counts`).

        `weights` is either a mapping by source, which excludes unlisted sources, or a sequence
        cycled over the sources in code point order, nulls last. The total token budget is `budget`
        times the input token count. Each target is capped at `max_epochs` times the source size,
        and the excess is redistributed by weight. Targets are met to the nearest token, so a
        source's last block and last draw may be partial.

        Null is treated as a regular source, and rows are not deduplicated. The input is
        materialized once, so drop `text` if only `taken` is needed.
        """
        size = zeroifnull("size").cast("long")
        documents = pack_rows(df, origin=struct("source"), size=size)
        documents = write_scratch_table(
            documents.withColumn("number", monotonically_increasing_id())
        )
        totals = documents.groupBy("origin").agg(F.sum("size").alias("source_size"))
        sources = _with_targets(_with_weights(totals, weights), budget, max_epochs)
        quotas = _with_quotas(sources, max_epochs, block_tokens)
        slots = _assign_slots(
            _generate_draws(quotas, shard_blocks, seed), block_tokens, seed
        )
        block_segments = _map_documents_to_blocks(documents, quotas, block_tokens, seed)
        length = least("length", col("room") - col("offset"))
        segments = (
            slots.join(block_segments, ["origin", "block"])
            .select(
                "shard",
                "slot",
                "offset",
                "epoch",
                "number",
                "start",
                length.alias("length"),
            )
            .filter(col("length") > 0)
        )
        return cls(documents, sources, write_scratch_table(segments))

    def taken(self) -> DataFrame:
        """Return all input rows with `source_size`, source `target` and tokens sampled (`taken`)."""
        token_counts = self.segments.groupBy("number").agg(
            F.sum("length").alias("taken")
        )
        rows = salted_join(self.documents, self.sources, ["origin"]).join(
            token_counts, "number", "left"
        )
        metrics = {
            name: zeroifnull(name) for name in ("source_size", "target", "taken")
        }
        return unpack_rows(rows, **metrics)

    def blocks(self) -> DataFrame:
        """Return the training blocks: the `source` and `tokens` for each `shard` and `slot`."""
        words = regexp_extract_all(text_or_empty("row.text"), lit(_WORD), 0)
        segments = _bind_once(
            words,
            lambda words: transform(
                "parts", lambda p: p.withField("tokens", _slice(words, p))
            ),
        )
        sorted_segments = array_sort(collect_list(struct("offset", "tokens")))
        return (
            self._parts_by("number")
            .select("origin.source", inline(segments))
            .groupBy("shard", "slot", "source")
            .agg(flatten(sorted_segments["tokens"]).alias("tokens"))
        )

    def texts(self) -> DataFrame:
        """Return the mix as documents, with one row per input row and `epoch` that samples it.

        `size` counts sampled tokens. Fully sampled texts are unchanged; others keep only those tokens.
        """
        size = aggregate("parts", lit(0).cast("long"), lambda acc, p: acc + p["length"])
        excerpt = _bind_once(
            regexp_extract_all("row.text", lit(_SPACED_WORD), 0),
            lambda words: flatten(transform("parts", lambda part: _slice(words, part))),
        )
        text = when(size == col("size"), col("row.text")).otherwise(
            array_join(excerpt, "")
        )
        rows = self._parts_by("number", "epoch")
        return unpack_rows(rows, text=text, size=size, epoch="epoch")

    def _parts_by(self, *keys: str) -> DataFrame:
        """Join documents to segments grouped into `parts`, to avoid duplicating text per block."""
        part = struct("start", "length", "shard", "slot", "offset")
        parts = self.segments.groupBy(*keys).agg(
            array_sort(collect_list(part)).alias("parts")
        )
        return self.documents.join(parts, "number")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _slice(words: Column, part: Column) -> Column:
    return F.slice(words, part["start"].cast("int") + 1, part["length"].cast("int"))


def _integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _with_weights(totals: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError(
            "there must be weights, and each must be finite and not negative"
        )
    if isinstance(weights, Mapping):
        source = col("origin.source")
        weight_cases = (
            when(source.eqNullSafe(name), float(w)) for name, w in weights.items()
        )
        return totals.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ranked = with_running_aggregates(
        totals, [], [asc_nulls_last("origin.source")], rank=count_before()
    )
    weight_cycle = lit([float(value) for value in values])
    return ranked.withColumn(
        "weight", weight_cycle[(col("rank") % len(values)).cast("int")]
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate targets by water-filling: equal tokens per unit weight, up to each source's cap.

    Sources saturate in order of cap per unit weight. Assuming any prefix of that order is
    saturated gives a lower bound on the true fill level, which is the maximum of these bounds.
    """
    sources = write_scratch_table(sources.select("origin", "source_size", "weight"))
    total_tokens, total_weight = (
        x or 0 for x in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )
    token_cap = col("source_size") * float(max_epochs)
    running_totals = with_running_aggregates(
        sources.filter(col("weight") > 0),
        [],
        [try_divide(token_cap, "weight"), "origin"],
        spent=sum_before(token_cap),
        full=sum_before("weight"),
    )
    levels = (budget * total_tokens - col("spent")) / greatest(
        total_weight - col("full"), "weight"
    )
    fill_level = running_totals.agg(F.max(levels)).first()[0] or 0.0
    return sources.withColumn("target", least(token_cap, fill_level * col("weight")))


def _with_quotas(sources: DataFrame, max_epochs: float, block_tokens: int) -> DataFrame:
    """Compute each source's rounded target (`wanted`), `blocks`, draw `quota` and start offsets."""

    def count_blocks(tokens: Column) -> Column:
        return _integer_divide(tokens + block_tokens - 1, block_tokens)

    size = col("source_size")
    target = col("wanted")
    rounded = least(F.round("target").cast("long"), floor(size * max_epochs))
    quotas = (
        sources.select(
            "origin", size, rounded.alias("wanted"), count_blocks(size).alias("blocks")
        )
        .filter(size > 0)
        .withColumn(
            "quota",
            _integer_divide(target, size) * col("blocks") + count_blocks(target % size),
        )
    )
    offsets = {"first_ticket": sum_before("quota"), "first_token": sum_before(size)}
    return write_scratch_table(
        with_running_aggregates(quotas, [], ["origin"], **offsets).filter(target > 0)
    )


def _generate_draws(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Expand each source's quota into rows with a zero-based `draw` index and a `shard`."""
    total_draws, num_sources = quotas.agg(
        zeroifnull(F.sum("quota")), F.count("*")
    ).first()
    num_shards = math.ceil(total_draws / shard_blocks)
    # Sample sources with replacement: each owns a range of `ticket` values as large as its quota.
    samples = quotas.sparkSession.range(total_draws).select(
        _integer_divide("id", shard_blocks).alias("shard"),
        pmod(xxhash64(lit(seed), "id"), lit(max(total_draws, 1))).alias("ticket"),
    )
    first = col("first_ticket")
    last = col("first_ticket") + col("quota") - 1
    range_bins = sequence(
        _integer_divide(first, _TICKETS_PER_GROUP),
        _integer_divide(last, _TICKETS_PER_GROUP),
    )
    counts = write_scratch_table(
        samples.withColumn("book", _integer_divide("ticket", _TICKETS_PER_GROUP))
        .join(quotas.withColumn("book", explode(range_bins)), "book")
        .filter(col("ticket").between(first, last))
        .groupBy("origin", "shard")
        .count()
        .union(quotas.select("origin", lit(num_shards), "quota"))
    )
    counts = write_scratch_table(
        with_running_aggregates(
            counts, ["origin"], ["shard"], before=sum_before("count")
        )
    )
    end = least(col("before") + col("count"), "quota")
    # Sampling variance leaves a source with a shortfall of about the square root of its quota.
    num_trailing_shards = max(
        1, math.ceil(math.sqrt(total_draws * num_sources) / shard_blocks)
    )
    trailing_shard = num_shards + pmod(
        xxhash64(lit(seed), "origin", "draw"), lit(num_trailing_shards)
    )
    return (
        salted_join(counts, quotas, ["origin"])
        .filter(col("before") < end)
        .repartition(get_shuffle_partitions(quotas.sparkSession), "shard", "origin")
        .withColumn("draw", explode(sequence("before", end - 1)))
        .withColumn(
            "shard",
            when(col("shard") < num_shards, col("shard")).otherwise(trailing_shard),
        )
    )


def _assign_slots(draws: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Assign each draw a shard `slot`, `epoch`, `block` and remaining token budget (`room`)."""
    size = col("source_size")
    position = col("draw") % col("blocks")
    epoch = _integer_divide("draw", col("blocks"))
    full_blocks = _integer_divide(size, block_tokens)
    # Keep the partial block last in each epoch, so the token count before any draw is known.
    shuffled = permute_index(
        position, full_blocks, xxhash64(lit(seed), "origin", epoch)
    )
    sort_key = xxhash64("origin", "draw", lit(seed))
    slot = (
        row_number().over(
            Window.partitionBy("shard").orderBy(sort_key, "origin", "draw")
        )
        - 1
    )
    return draws.select(
        "origin",
        "shard",
        slot.alias("slot"),
        epoch.alias("epoch"),
        when(position < full_blocks, shuffled).otherwise(position).alias("block"),
        (col("wanted") - epoch * size - position * block_tokens).alias("room"),
    )


def _map_documents_to_blocks(
    documents: DataFrame, quotas: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Map each document's token ranges to positions in its source's blocks."""
    sort_key = xxhash64(lit(seed), "row.doc_id").alias("lot")
    rows = documents.filter(col("size") > 0).select(
        "origin", "number", "size", sort_key
    )
    # Use one global prefix sum, so partitions stay balanced even when source sizes are skewed.
    offsets = with_running_aggregates(
        rows, [], ["origin", "lot", "size", "number"], before=sum_before("size")
    )
    offsets = HotKeys.find(rows, ["origin"]).join(
        offsets, quotas.select("origin", "first_token")
    )
    start = col("before") - col("first_token")
    end = start + col("size")
    blocks = sequence(
        _integer_divide(start, block_tokens), _integer_divide(end - 1, block_tokens)
    )
    block_start = col("block") * block_tokens
    segment_start = greatest(start, block_start)
    return offsets.withColumn("block", explode(blocks)).select(
        "origin",
        "block",
        "number",
        (segment_start - block_start).alias("offset"),
        (segment_start - start).alias("start"),
        (least(end, block_start + block_tokens) - segment_start).alias("length"),
    )
