"""Stored arrays of the language model: shortened keys and counts are read back right."""

import numpy as np
import pytest

from epilake.llm import kneser_ney


@pytest.mark.parametrize("kind", ["<u4", "<u8"])
@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_keys_are_found_in_their_shards(tmp_path, kind, size):
    rng, folder = np.random.default_rng(7), f"file://{tmp_path}"
    keys = np.unique(rng.integers(0, 1 << 64, 2 * size + 5, np.uint64))
    known, bits = np.sort(rng.permutation(keys)[:size]), 2
    for shard in range(1 << bits):
        kneser_ney.save_keys(folder, f"k-{shard}", known[kneser_ney.shard_of(known, bits) == shard], bits, kind)
    hits = list(kneser_ney.found(keys, folder, "k", bits))
    assert np.array_equal(keys[np.concatenate([hit for _, hit, _ in hits])], known)
    for shard, hit, at in hits:
        assert np.array_equal(known[kneser_ney.shard_of(known, bits) == shard][at], keys[hit])


@pytest.mark.parametrize("shape", [(6,), (3, 2)])
def test_large_counts_are_kept_in_full(tmp_path, shape):
    values = np.array([0, 254, 255, 256, 1 << 40, 3]).reshape(shape)
    kneser_ney.save_counts(f"file://{tmp_path}", "c", values)
    places = np.array([2, 0, 1, 2])
    assert np.array_equal(kneser_ney.counts_at(f"file://{tmp_path}", "c", places), values[places])


def test_words_on_their_way_keep_their_numbers():
    words = np.unique(np.random.default_rng(3).integers(0, 1 << 64, 1_000, np.uint64))
    assert np.array_equal(kneser_ney.expanded_steps(kneser_ney.squeezed_steps(words), len(words)), words)
    assert np.array_equal(words * kneser_ney.SPREAD * kneser_ney.UNSPREAD, words)
