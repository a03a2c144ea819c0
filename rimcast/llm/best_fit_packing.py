"""Bin packing of tokenized documents, using a genetic algorithm to minimize the sequence count.

Documents are tokenized once, split into pieces and stored. Pieces shorter than a sequence are
hash-partitioned into groups of bounded size. Each group is optimized by several islands (see
``evolution``), which are distributed across cores and receive only the piece lengths. Between
epochs, a shuffle migrates each island's best packing to the next island in its group. The best
packing of each group is then joined back to the pieces.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rimcast.llm.batches import (
    to_binary_array,
    broadcast,
    bytes_and_offsets,
    concat_ranges,
    iter_slices,
)
from rimcast.llm.evolution import Island, bin_count_lower_bound
from rimcast.llm.expressions import text_or_empty
from rimcast.llm.skew import group_evenly
from rimcast.llm.tokens import ID, TextEncoder, read_tokenizer
from rimcast.sources.folders import new_work_dir
from rimcast.sources.frames import store

SEQUENCE_LENGTH = 1024
END_OF_TEXT = 2

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids binary, copy bigint"
)
_ISLAND_SCHEMA = "island bigint, sizes array<int>, packings array<binary>, bins int"


@dataclass(frozen=True)
class SearchConfig:
    """Genetic algorithm settings, applied to each group of about ``group_pieces`` short pieces.

    Each of a group's ``islands`` maintains a ``population`` of packings and generates up to
    ``births`` offspring in each of the ``epochs``. An island stops early once it has a provably
    optimal packing.
    """

    group_pieces: int = 4096
    islands: int = 4
    population: int = 4
    epochs: int = 3
    births: int = 24
    seed: int = 0


def _tokenize_and_split(
    encoder: Broadcast,
    length: int,
    eos_token_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and split it into a remainder followed by full-length pieces.

    ``copy`` distinguishes input rows in a batch that share a ``doc_id``.
    """

    def next_occurrence(doc_id: int | None) -> int:
        occurrences[doc_id] += 1
        return occurrences[doc_id]

    for batch in batches:
        occurrences = Counter()
        for row_slice in iter_slices(batch["text"]):
            data, offsets = bytes_and_offsets(encoder.value(batch["text"][row_slice]))
            token_ids = np.insert(
                data.view(ID), offsets[1:] // ID.itemsize, eos_token_id
            )
            num_full_pieces, remainder = np.divmod(
                np.diff(offsets) // ID.itemsize, length
            )
            doc_index = np.repeat(np.arange(len(num_full_pieces)), num_full_pieces + 1)
            piece_index = concat_ranges(
                np.zeros_like(num_full_pieces), num_full_pieces + 1
            )
            first_piece_length = remainder[doc_index] + 1
            lengths = np.where(piece_index == 0, first_piece_length, length)
            doc_ids = batch["doc_id"][row_slice]
            columns = {
                "doc_id": doc_ids.take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": first_piece_length + piece_index * length - lengths,
                "length": lengths,
                "ids": to_binary_array(token_ids, np.r_[0, lengths.cumsum()]),
                "copy": np.fromiter(
                    map(next_occurrence, doc_ids.to_pylist()), np.int64
                )[doc_index],
            }
            yield pa.record_batch(columns)


def _evolve_island(
    search: SearchConfig, length: int, epoch: int, key: tuple, rows: pa.Table
) -> pa.Table:
    """Evolve one island for one epoch, starting from its own packings and any migrated packing."""
    island_id = key[0].as_py()
    sizes = rows["sizes"].drop_null()
    rng = np.random.default_rng([search.seed, island_id, epoch])
    island = Island(sizes[0].values.to_numpy().astype(np.int64), length, rng)
    serialized = sorted(
        packing for row in rows["packings"].to_pylist() for packing in row
    )
    packings = [np.frombuffer(packing, np.int32) for packing in serialized]
    packings = packings or island.founders(
        search.population, bin_count_lower_bound(island.sizes, length)
    )
    packings = island.evolved(packings, search.population, search.births)
    columns = {
        "island": [island_id],
        "sizes": sizes,
        "packings": [[packing.tobytes() for packing in packings]],
        "bins": pa.array([packings[0].max() + 1], pa.int32()),
    }
    return pa.table(columns)


def migrate_best_packings(islands: DataFrame, per_group: int) -> DataFrame:
    """Keep each island's packings and copy its best to the next in its group (ring migration)."""
    next_island = f"island - island % {per_group} + (island + 1) % {per_group}"
    population = F.struct("island", "sizes", "packings")
    migrant = F.expr(
        f"struct({next_island} AS island, NULL AS sizes, slice(packings, 1, 1) AS packings)"
    )
    return islands.select(F.inline(F.array(population, migrant)))


def find_best_packings(
    groups: DataFrame, length: int, search: SearchConfig
) -> DataFrame:
    """Return the ``packing`` with the fewest bins found for each ``group`` of piece ``sizes``."""
    first_island = F.col("group") * search.islands
    islands = groups.select(
        F.explode(F.sequence(first_island, first_island + search.islands - 1)).alias(
            "island"
        ),
        "sizes",
        F.array().cast("array<binary>").alias("packings"),
    )
    for epoch in range(search.epochs):
        populations = (
            migrate_best_packings(islands, search.islands) if epoch else islands
        )
        islands = _run_epoch(populations, search, length, epoch)
    best = F.min(F.struct("bins", "island", F.col("packings")[0].alias("packing")))
    by_group = islands.groupBy(F.expr(f"island div {search.islands}").alias("group"))
    return by_group.agg(best["packing"].alias("packing"))


def _run_epoch(
    populations: DataFrame, search: SearchConfig, length: int, epoch: int
) -> DataFrame:
    parallelism = populations.sparkSession.sparkContext.defaultParallelism
    return group_evenly(populations, "island", tasks=parallelism).applyInArrow(
        lambda key, rows: _evolve_island(search, length, epoch, key, rows),
        _ISLAND_SCHEMA,
    )


def _assign_bin_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each piece's offset in its bin, using the bin's first key as its ``sequence_id``."""
    for batch in batches:
        for keys, sizes, packing in zip(
            batch["keys"], batch["sizes"], batch["packing"]
        ):
            bins = np.frombuffer(packing.as_py(), np.int32)
            order = np.argsort(bins, kind="stable")
            keys = keys.values.to_numpy()[order]
            sizes = sizes.values.to_numpy()[order]
            starts = np.cumsum(sizes, dtype=np.int64) - sizes
            first_in_bin = np.searchsorted(bins[order], bins[order])
            columns = {
                "key": keys,
                "sequence_id": keys[first_in_bin],
                "offset": starts - starts[first_in_bin],
            }
            yield pa.record_batch(columns)


def pack_best_fit(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    length: int = SEQUENCE_LENGTH,
    eos_token_id: int = END_OF_TEXT,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``), append ``eos_token_id`` to each, and pack them.

    Only documents longer than a sequence are split: the first piece holds the remainder, and each
    later piece fills a sequence. Returns one row per piece with its ``doc_id``, zero-based
    ``piece`` index, ``start`` in the document, ``length``, binary-encoded token ``ids``, their
    checksum ``ids_crc32``, and its ``sequence_id`` and ``offset`` in that sequence. No group uses
    more sequences than best-fit decreasing would.

    Every token belongs to exactly one piece, regardless of text length. Null or empty text yields
    only the EOS token. All rows are packed, including duplicates and rows with a null ``doc_id``.
    Ties are broken by seeded hashes. Other columns are ignored, and empty input gives an empty
    result.
    """
    if (
        min(
            length,
            search.group_pieces,
            search.islands,
            search.population,
            search.epochs,
        )
        < 1
    ):
        raise ValueError(
            "sequences, groups, islands, populations and epochs cannot be empty"
        )
    spec = read_tokenizer(tokenizer_path)
    model = Tokenizer.from_str(json.dumps(spec)).model
    encoder = TextEncoder(
        spec, lambda word: [token.id for token in model.tokenize(word)]
    )
    # Broadcast the encoder so that its cache of encoded words is reused across tasks.
    broadcast_encoder = broadcast(docs.sparkSession, encoder)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    tokenized = texts.mapInArrow(
        partial(_tokenize_and_split, broadcast_encoder, length, eos_token_id),
        _PIECE_SCHEMA,
    )
    keyed = tokenized.withColumns(
        {"ids_crc32": F.crc32("ids"), "key": F.monotonically_increasing_id()}
    )
    pieces = store(keyed, new_work_dir(docs.sparkSession, "pieces"))

    piece_hash = F.xxhash64(F.lit(search.seed), "doc_id", "ids_crc32", "copy")
    short_pieces = pieces.where(F.col("length") < length)
    num_groups = max(1, math.ceil(short_pieces.count() / search.group_pieces))
    member = F.struct(
        F.col("length").cast("int").alias("size"), piece_hash.alias("lot"), "key"
    )
    members = F.sort_array(F.collect_list(member), asc=False)
    groups = short_pieces.groupBy(
        F.pmod(piece_hash, F.lit(num_groups)).alias("group")
    ).agg(members["size"].alias("sizes"), members["key"].alias("keys"))
    packed = groups.join(find_best_packings(groups, length, search), "group")
    assignments = packed.mapInArrow(
        _assign_bin_offsets, "key bigint, sequence_id bigint, offset bigint"
    )

    full_pieces = pieces.where(F.col("length") == length)
    full_sequences = full_pieces.selectExpr("*", "key AS sequence_id", "0L AS offset")
    return (
        short_pieces.join(assignments, "key")
        .unionByName(full_sequences)
        .drop("key", "copy")
    )
