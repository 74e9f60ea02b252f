"""URL filtering with a sorted array of 64-bit xxHash digests, memory-mapped on the executors.

All tasks on a node share the mapped memory, so even millions of rules add almost no per-task
memory overhead, and the input pages are never shuffled.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from threatsift.llm import storage
from threatsift.llm.arrays import expand_segments
from threatsift.llm.tasks import Columns, with_arrow_columns
from threatsift.runtime import materialize, create_scratch_folder, ship_package

VERDICTS = ("allow", "block")
# Lookups must use the same seed as Spark's xxhash64.
_SEED = 42
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class RuleIndex:
    """A sharded rule index: file names by shard and the rules' (host depth, path length) pairs."""

    files: dict[int, str]
    shards: int
    shapes: list[tuple[int, int]]
    digest_bits: int

    def judge(
        self, pages: DataFrame, url_col: str = "url", default: str = "allow"
    ) -> DataFrame:
        """Add or replace `host`, `path`, the longest matching `rule` and its `verdict`.

        The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The
        path runs from there to the next `?` or `#`. A rule matches its host and all subdomains when
        its path is a prefix of the URL path. Ties in rule length are broken by the longer host.
        If no rule matches, `rule` is null and the verdict is `default`. A null URL, or one without
        `://`, has an empty host and path. Duplicate rows get the same verdict.
        """
        parts = (
            F.regexp_extract(F.col(url_col), _HOST_AND_PATH_PATTERN, group)
            for group in (1, 2)
        )
        host, path = (F.coalesce(part, F.lit("")) for part in parts)
        parsed_df = pages.withColumns({"host": _ascii_lower(host), "path": path})
        address = F.concat("host", "path")
        matched_df = with_arrow_columns(
            parsed_df, address, self._match, "rule string, verdict string"
        )
        return matched_df.withColumn("verdict", F.coalesce("verdict", F.lit(default)))

    def _match(self, addresses: pa.Array) -> Columns:
        candidate_lists = pa.array(
            map(self._candidates, addresses.to_pylist()), pa.list_(pa.string())
        )
        candidates = candidate_lists.flatten()
        row_indices = pc.list_parent_indices(candidate_lists).to_numpy()
        verdicts = np.full(len(candidates), None)
        for match_indices, verdict in self._probe(candidates):
            verdicts[match_indices] = verdict
        hits = np.flatnonzero(verdicts.astype(bool))
        matched_rows, first_hit = np.unique(row_indices[hits], return_index=True)
        best_indices = np.full(len(addresses), -1)
        best_indices[matched_rows] = hits[first_hit]
        best_indices = pa.array(best_indices, mask=best_indices < 0)
        verdict = pa.array(verdicts, pa.string()).take(best_indices)
        return {"rule": candidates.take(best_indices), "verdict": verdict}

    def _candidates(self, address: str) -> list[str]:
        """Return the candidate rules for `address` based on `shapes`, highest priority first."""
        host, slash, rest = address.partition("/")
        labels, path = host.split("."), slash + rest
        candidates = (
            ".".join(labels[-depth:]) + path[:length]
            for depth, length in self.shapes
            if depth <= len(labels) and length <= len(path)
        )
        return sorted(candidates, key=len, reverse=True)

    def _probe(self, candidates: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and verdicts of the candidates found in each shard."""
        digests = (
            xxh64_intdigest(candidate, _SEED) for candidate in candidates.to_pylist()
        )
        keys = np.fromiter(digests, np.uint64).view(np.int64) >> (64 - self.digest_bits)
        for shard, file_name in self.files.items():
            with pa.memory_map(SparkFiles.get(file_name)) as mapped_file:
                entries = pa.ipc.open_file(mapped_file).get_batch(0)
                sorted_keys = entries["key"].to_numpy()
                probe_indices = np.flatnonzero(keys % self.shards == shard)
                starts = np.searchsorted(sorted_keys, keys[probe_indices], "left")
                segment_ids, offsets = expand_segments(
                    np.searchsorted(sorted_keys, keys[probe_indices], "right") - starts
                )
                probe_indices, entry_indices = (
                    probe_indices[segment_ids],
                    starts[segment_ids] + offsets,
                )
                is_match = pc.equal(
                    candidates.take(probe_indices), entries["rule"].take(entry_indices)
                )
                is_match = is_match.to_numpy(zero_copy_only=False)
                yield probe_indices[is_match], entries["verdict"].take(
                    entry_indices[is_match]
                ).to_numpy(zero_copy_only=False)


def build_rule_index(
    rules: DataFrame,
    rules_per_shard: int = 2_000_000,
    max_index_bytes: int = 16 * 1024**3,
    digest_bits: int = 64,
) -> RuleIndex:
    """Write `rules` (host, path, verdict) to digest-sorted shards for executors to memory-map.

    Rules without a host, or whose verdict is neither `allow` nor `block`, are ignored. A null or
    empty path matches every page on the host; other paths get a leading `/` if it is missing. If a
    rule has conflicting verdicts, `block` takes precedence. The files are copied to every node, so
    an index that would exceed `max_index_bytes` raises `ValueError`. Lowering `digest_bits`
    increases hash collisions but never changes a verdict.
    """
    spark = rules.sparkSession
    host = _ascii_lower(F.col("host"))
    path = F.regexp_replace(F.coalesce("path", F.lit("")), r"\A(?=[^/])", "/")
    entries_df = materialize(
        rules.filter((host != "") & F.col("verdict").isin(*VERDICTS))
        .groupBy(
            F.concat(host, path).alias("rule"),
            F.size(F.split(host, r"\.")).alias("depth"),
            F.length(path).alias("length"),
        )
        .agg(F.max("verdict").alias("verdict")),
        "url-rules",
    )
    # In addition to the rule text, each entry stores a key, two offsets and a verdict.
    rule_count, index_bytes = entries_df.agg(
        F.count("*"), F.sum(F.octet_length("rule") + 21)
    ).first()
    if rule_count and index_bytes > max_index_bytes:
        raise ValueError(
            f"The rule index would take {index_bytes} bytes, more than {max_index_bytes}"
        )
    n_shards = max(1, math.ceil(rule_count / rules_per_shard))
    folder = create_scratch_folder(spark, "url-index")
    index_id = uuid.uuid4().hex

    def write_shard(table: pa.Table) -> pa.Table:
        file_name = f"rules-{index_id}-{table['shard'][0]}.arrow"
        sorted_table = (
            table.select(["key", "rule", "verdict"]).sort_by("key").combine_chunks()
        )
        with storage.create(f"{folder}/{file_name}") as file:
            with pa.ipc.new_file(file, sorted_table.schema) as writer:
                writer.write_table(sorted_table)
        return pa.table({"shard": table["shard"][:1], "name": [file_name]})

    ship_package(spark)
    key = F.shiftright(F.xxhash64("rule"), 64 - digest_bits)
    keyed_df = entries_df.withColumns(
        {"key": key, "shard": F.pmod(key, F.lit(n_shards))}
    )
    files_df = keyed_df.groupBy("shard").applyInArrow(
        write_shard, "shard long, name string"
    )
    files = dict(files_df.collect())
    for file_name in files.values():
        spark.sparkContext.addFile(f"{folder}/{file_name}")
    shapes = entries_df.select("depth", "length").distinct().collect()
    return RuleIndex(
        files, n_shards, sorted(map(tuple, shapes), reverse=True), digest_bits
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
