"""Test genetic bin packing against exhaustive search and check that token ids round-trip exactly."""

from __future__ import annotations

import json
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rimcast.llm import queries
from rimcast.llm.best_fit_packing import (
    SearchConfig,
    find_best_packings,
    migrate_best_packings,
    pack_best_fit,
)
from rimcast.llm.evolution import UNPLACED, Island, bin_count_lower_bound
from rimcast.llm.tables import read_table
from rimcast.llm.tokens import ID, read_tokenizer
from rimcast.sources.frames import create_small_df
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

# These sizes fill nine bins of capacity 100 exactly, but best-fit decreasing uses eleven.
ADVERSARIAL_SIZES = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12


def make_island(sizes, capacity, seed=0):
    return Island(np.array(sizes), capacity, np.random.default_rng(seed))


def brute_force_min_bins(sizes, capacity, loads=()):
    if not sizes:
        return len(loads)
    size, *rest = sizes
    feasible_bins = [n for n, load in enumerate(loads) if load + size <= capacity]
    candidates = {(*loads[:n], loads[n] + size, *loads[n + 1 :]) for n in feasible_bins}
    return min(
        brute_force_min_bins(rest, capacity, candidate)
        for candidate in [*candidates, (*loads, size)]
    )


def expected_pieces(rows, max_length):
    tokenizer = Tokenizer.from_str(json.dumps(read_tokenizer()))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], ID
        )
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -max_length))
        ):
            piece = token_ids[max(end - max_length, 0) : end]
            yield doc_id, piece_index, end - len(piece), len(
                piece
            ), piece.tobytes(), zlib.crc32(piece.tobytes())


def sequence_loads(pieces):
    loads = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == loads[piece.sequence_id]
        loads[piece.sequence_id] += piece.length
    return list(loads.values())


@given(st.lists(st.integers(1, 20), min_size=1, max_size=50))
def test_initial_population_starts_with_best_fit_decreasing(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        if best_fit_load := max(
            (load for load in loads if load + size <= 20), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    island = make_island(sizes, 20)
    assert sorted(island.loads(island.founders(3)[0])) == sorted(loads)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 19), min_size=1, max_size=8), st.integers(19, 24))
def test_small_inputs_reach_optimum_and_lower_bound_holds(sizes, capacity):
    island = make_island(sizes, capacity)
    loads = island.loads(island.evolved(island.founders(4), 4, 200)[0])
    assert loads.sum() == sum(sizes) and 0 < loads.min() <= loads.max() <= capacity
    assert (
        bin_count_lower_bound(island.sizes, capacity)
        <= brute_force_min_bins(sizes, capacity)
        == len(loads)
    )


@pytest.mark.parametrize("seed", range(5))
def test_crossover_inherits_whole_bins_and_selects_well_filled_donor_bins(seed):
    island = make_island(np.random.default_rng(seed).integers(10, 70, 400), 100, seed)
    host, donor = island.founders(2)
    child = island.crossed(host, donor)

    def count_bin_contents(packing, bin_ids):
        return Counter(
            tuple(sorted(island.sizes[packing == bin_id])) for bin_id in set(bin_ids)
        )

    injected = count_bin_contents(child, child[child > host.max()])
    inherited = count_bin_contents(
        child, child[(child <= host.max()) & (child != UNPLACED)]
    )
    assert (
        injected
        and injected <= count_bin_contents(donor, donor)
        and inherited < count_bin_contents(host, host)
    )
    assert min(map(sum, injected)) >= np.median(island.loads(donor))
    assert island.loads(island.best_fit(child)).sum() == island.sizes.sum()


def test_best_packing_migrates_to_next_island_in_same_group(spark):
    rows = [(n, [n], [b"best %d" % n, b"other %d" % n]) for n in range(4)]
    islands_df = create_small_df(
        spark, rows, "island bigint, sizes array<int>, packings array<binary>"
    )
    migrated_df = migrate_best_packings(islands_df, per_group=2)
    assert_rows_equal(migrated_df.where("sizes IS NOT NULL"), rows)
    expected_migrants = [(n, None, [b"best %d" % (n ^ 1)]) for n in range(4)]
    assert_rows_equal(migrated_df.where("sizes IS NULL"), expected_migrants)


def test_island_search_uses_fewer_bins_than_best_fit_decreasing(spark):
    assert make_island(ADVERSARIAL_SIZES, 100).founders(1)[0].max() + 1 == 11
    medium_sizes = np.random.default_rng(0).integers(14, 68, 3000).tolist()
    groups_df = create_small_df(
        spark,
        enumerate([ADVERSARIAL_SIZES, medium_sizes]),
        "group bigint, sizes array<int>",
    )
    best_packings = sorted(
        collect_rows(find_best_packings(groups_df, 100, SearchConfig()))
    )
    adversarial_packing, medium_packing = (
        np.frombuffer(packing, np.int32) for _, packing in best_packings
    )
    assert (
        make_island(ADVERSARIAL_SIZES, 100).loads(adversarial_packing).tolist()
        == [100] * 9
    )
    baseline = make_island(medium_sizes, 100)
    assert (
        baseline.loads(medium_packing).max() == 100
        and medium_packing.max() < baseline.founders(1)[0].max() - 3
    )


def test_packs_every_token_exactly_once_without_gaps(spark):
    rng = random.Random(1)
    texts = [generate_text(rng.randrange(150), seed) for seed in range(200)]
    rows = with_edge_case_rows(
        [*texts, " a" * 127, " a" * 128, " a" * 255, *["same"] * 50]
    )
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    pieces = pack_best_fit(
        docs_df, length=128, search=SearchConfig(group_pieces=100)
    ).collect()
    assert Counter(piece[:6] for piece in pieces) == Counter(expected_pieces(rows, 128))
    assert max(sequence_loads(pieces)) == 128


def test_report_covers_all_documents_with_near_optimal_sequence_count(
    spark, medium_dir
):
    rows = collect_rows(
        read_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    pieces = queries.best_fit_pieces(spark, medium_dir).collect()
    expected = [
        (*metadata, checksum) for *metadata, _, checksum in expected_pieces(rows, 1024)
    ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    loads = sequence_loads(pieces)
    baseline = make_island([piece.length for piece in pieces], 1024)
    assert max(loads) == 1024 and len(loads) <= baseline.founders(1)[0].max() + 1
    assert len(loads) < 1.003 * bin_count_lower_bound(baseline.sizes, 1024)


def test_empty_input_returns_no_rows(spark):
    assert pack_best_fit(make_documents_df(spark, [])).collect() == []
