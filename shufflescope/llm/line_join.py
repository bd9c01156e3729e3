"""Find every line token set that is similar to an earlier one, without enumerating all similar pairs.

One earlier match is enough to remove a line, so each line is first compared only with its best candidates.
This resolves almost every member of a large near-duplicate cluster at a cost linear in the cluster size. The
unresolved lines are then compared with all candidates that pass the filters, which makes the result exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from shufflescope.llm import line_sets, prefix_filter
from shufflescope.llm.arrays import concat_bytes
from shufflescope.llm.chunks import map_text_chunks
from shufflescope.llm.sketches import HashCounts, BloomFilter
from shufflescope.operators.batches import arrow_schema, map_batches
from shufflescope.operators.unions import union_all
from shufflescope.session import session_settings, get_shuffle_partitions
from shufflescope.workspace import materialize, release_materialized

_CANDIDATES_SCHEMA = (
    "token INT, digest BIGINT, place BIGINT, partner BIGINT, postings BINARY"
)
_PAIRS_SCHEMA = "digest BIGINT, partner BIGINT"
_SHARDS_PER_PARTITION = 4
_POSTING_PARTITIONS_FACTOR = 4


@dataclass(frozen=True)
class LineJoin:
    """A Jaccard similarity self-join of lines. The two size parameters affect performance, never the result.

    A task holds about ``shard_postings`` postings at a time, and the first pass checks ``reach`` neighbours
    in each of a line's posting lists.
    """

    threshold: float = 0.8
    shard_postings: int = 100_000
    reach: int = 512

    def __post_init__(self) -> None:
        if not 0 < self._ratio <= 1 or self.shard_postings < 1 or self.reach < 2:
            raise ValueError(
                "The threshold lies above 0 and up to 1, a shard needs room, and reach is at least 2."
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def later_matches(self, texts: DataFrame, counts: HashCounts) -> DataFrame:
        """Return the ``digest`` of each token set whose first occurrence comes after that of a similar set.

        ``texts`` has columns ``(doc_id, text)``, and ``counts`` gives the number of lines containing each token.
        """
        spark = texts.sparkSession
        # Postings are larger than the texts, so use more shuffle partitions and delete the shuffle files once read.
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(
                _POSTING_PARTITIONS_FACTOR * get_shuffle_partitions(spark)
            ),
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        }
        with session_settings(spark, shuffle_conf):
            candidates = materialize(self._propose(self._postings(texts, counts)))
        bloom = spark.sparkContext.broadcast(BloomFilter.of(candidates, "place"))
        tokenized = map_text_chunks(
            texts,
            partial(line_sets.token_rows, bloom),
            "digest BIGINT, tokens ARRAY<BIGINT>",
        )
        token_sets = materialize(tokenized.dropDuplicates(["digest"]))

        matches = [self._verified(candidates, token_sets)]
        unresolved = candidates.filter(col("postings").isNotNull()).select(
            "token", "digest", "postings"
        )
        probes = materialize(unresolved.join(matches[-1], "digest", "anti"))
        # About n / reach lines remain from a cluster of n. Repeat the same pass on them to reduce them further.
        for _ in range(math.floor(math.log(probes.count() or 1, self.reach))):
            hot_postings = self._crowded_lists(probes)
            if hot_postings is None:
                break
            matches.append(self._verified(self._propose(hot_postings), token_sets))
            prev_probes = probes
            probes = materialize(probes.join(matches[-1], "digest", "anti"))
            release_materialized(prev_probes)
        matches.append(
            self._verified(self._all_candidates(probes, unresolved), token_sets)
        )

        result = materialize(union_all(matches))
        release_materialized(candidates, token_sets, probes, *matches)
        return result

    def _postings(self, texts: DataFrame, counts: HashCounts) -> DataFrame:
        num_shards = self._shards(
            texts, int(counts.slots.sum(dtype=np.int64)) * (1 - self._ratio)
        )
        frequencies = texts.sparkSession.sparkContext.broadcast(counts)
        build_rows = partial(
            line_sets.posting_rows,
            frequencies,
            self._ratio,
            num_shards,
            self.shard_postings,
        )
        return map_batches(texts, build_rows, "shard BIGINT, postings BINARY")

    def _shards(self, df: DataFrame, num_postings: Fraction | int) -> int:
        return max(
            num_postings // self.shard_postings,
            _SHARDS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        )

    def _crowded_lists(self, probes: DataFrame) -> DataFrame | None:
        """Return ``(shard, postings)`` for tokens with more than ``reach`` probes, or ``None`` if there are none."""
        hot_tokens = probes.groupBy("token").count().filter(col("count") > self.reach)
        num_postings = hot_tokens.agg(F.sum("count")).first()[0]
        if not num_postings:
            return None
        shard = _shard_id(
            self._shards(probes, num_postings),
            _block_id(ceil(col("count") / self.shard_postings)),
        )
        return probes.join(materialize(hot_tokens), "token").select(shard, "postings")

    def _propose(self, sharded: DataFrame) -> DataFrame:
        """Return a row per posting that is in a candidate pair or unresolved. Only unresolved rows set ``postings``."""
        ratio = self._ratio
        window_size = self.reach
        schema = arrow_schema(_CANDIDATES_SCHEMA)

        def find_best_candidates(shard: pa.Table) -> pa.Table:
            postings = _unpack_postings(shard)
            partners, unresolved = prefix_filter.find_best_earlier_candidates(
                postings, ratio, window_size
            )
            unpaired = partners == prefix_filter.NO_PARTNER
            selected = unresolved | ~unpaired
            selected[partners[~unpaired]] = True
            rows = postings[selected]
            columns = {
                "token": rows["token"].copy(),
                "digest": rows["digest"].copy(),
                "place": line_sets.hash_line_positions(
                    rows["doc_id"], rows["line_no"]
                ).view(np.int64),
                "partner": pa.array(
                    postings["digest"][partners[selected]], mask=unpaired[selected]
                ),
                "postings": pa.array(
                    rows.view(f"V{rows.itemsize}").tolist(),
                    pa.binary(),
                    mask=~unresolved[selected],
                ),
            }
            return pa.Table.from_pydict(columns, schema)

        return sharded.groupBy("shard").applyInArrow(
            find_best_candidates, _CANDIDATES_SCHEMA
        )

    def _all_candidates(self, probes: DataFrame, partners: DataFrame) -> DataFrame:
        """Return every earlier candidate that passes the filters. Long posting lists are tiled across shards."""
        ratio = self._ratio
        schema = arrow_schema(_PAIRS_SCHEMA)
        is_probe = col("is_probe")
        tagged = probes.withColumn("is_probe", lit(True)).unionByName(
            partners.withColumn("is_probe", lit(False))
        )
        max_block_size = math.isqrt(self.shard_postings * self.reach)
        # A small probe side is cheap to replicate, so split its partners into smaller blocks.
        partners_per_block = least(
            greatest(col("probes"), lit(self.reach // 2)), lit(max_block_size)
        )
        grids = materialize(
            tagged.groupBy("token")
            .agg(
                count_if(is_probe).alias("probes"),
                count_if(~is_probe).alias("partners"),
            )
            .filter(col("probes") > 0)
            .withColumn("rows", ceil(col("probes") / max_block_size))
            .withColumn("columns", ceil(col("partners") / partners_per_block))
        )
        replicated_count = (
            grids.agg(F.sum(expr("probes * columns + partners * rows"))).first()[0] or 0
        )
        block_id = _block_id(when(is_probe, col("rows")).otherwise(col("columns")))
        other_block_ids = sequence(
            lit(0), when(is_probe, col("columns")).otherwise(col("rows")) - 1
        )
        tile = when(is_probe, array(block_id, "other")).otherwise(
            array("other", block_id)
        )
        tiled = tagged.join(grids, "token").withColumn(
            "other", explode(other_block_ids)
        )

        def generate_candidate_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard = pa.Table.from_batches(list(batches))
            sides = (
                _unpack_postings(shard.filter(mask))
                for mask in (shard["is_probe"], pc.invert(shard["is_probe"]))
            )
            for pairs in prefix_filter.find_all_earlier_candidates(*sides, ratio):
                yield pa.RecordBatch.from_arrays(list(pairs), schema=schema)

        sharded = tiled.select(
            _shard_id(self._shards(probes, replicated_count), tile),
            "is_probe",
            "postings",
        )
        return sharded.groupBy("shard").applyInArrow(
            generate_candidate_pairs, _PAIRS_SCHEMA
        )

    def _verified(self, pairs: DataFrame, token_sets: DataFrame) -> DataFrame:
        """Return the distinct digests whose Jaccard similarity with at least one candidate meets the threshold."""
        numerator, denominator = self._ratio.as_integer_ratio()
        overlap = size(array_intersect("tokens", "partner_tokens")).cast("long")
        total_size = size("tokens").cast("long") + size("partner_tokens")
        return materialize(
            pairs.filter(col("digest") != col("partner"))
            .select("digest", "partner")
            .distinct()
            .join(token_sets, "digest")
            .join(token_sets.toDF("partner", "partner_tokens"), "partner")
            .filter(overlap * (numerator + denominator) >= total_size * numerator)
            .select("digest")
            .distinct()
        )


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("token", "digest"), num_blocks)


def _shard_id(num_shards: int, salt: Column) -> Column:
    return pmod(xxhash64("token", salt), lit(num_shards)).alias("shard")


def _unpack_postings(rows: pa.Table) -> np.ndarray:
    return prefix_filter.build_posting_lists(
        np.frombuffer(concat_bytes(rows["postings"]), prefix_filter.POSTING_DTYPE)
    )
