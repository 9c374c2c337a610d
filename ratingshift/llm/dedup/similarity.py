"""Near-duplicate similarity settings and per-task operations: shingling, sketching and link verification."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ratingshift.llm.batches import (
    lengths_to_offsets,
    segment_sums,
    splitmix64,
    iter_slices,
    split_words,
)
from ratingshift.llm.dedup.setsketch import JointLikelihood, merge, compute_sketch

SKETCH_SCHEMA = "n_shingles BIGINT, fingerprint BINARY, registers BINARY"
LINK_SCHEMA = "node BIGINT, other BIGINT"

_SHINGLES_PER_CHUNK = 100_000


@dataclass(frozen=True)
class Similarity:
    """The similarity threshold and LSH settings for linking two texts as near duplicates.

    A text's shingles are its distinct runs of ``shingle_words`` consecutive words; a shorter text is a single shingle.
    Words are split on ASCII whitespace, and ASCII letters are lowercased.

    Attributes:
        percent: The minimum Jaccard similarity, as a percentage, for two sets to be linked.
        shingle_words: The number of words per shingle.
        band_registers: The number of registers per band. Higher values give fewer false positives but larger sketches.
        miss_chance: The false negative rate for a pair at the threshold, applied separately to banding and estimation.
    """

    percent: int = 80
    shingle_words: int = 5
    band_registers: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self):
        all_positive = (
            min(self.percent, self.shingle_words, self.band_registers, self.miss_chance)
            > 0
        )
        if not all_positive or self.percent > 100 or self.miss_chance >= 1:
            raise ValueError(f"{self} is out of range")

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to keep the false negative rate within ``miss_chance``."""
        collision_prob = (self.percent / 100) ** self.band_registers
        return (
            math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )


def shingle_sets(similarity: Similarity, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's shingle set as sorted 64-bit hashes."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    vocabulary_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
    )
    for codes in words.by_text():
        word_hashes = vocabulary_hashes[codes]
        width = min(similarity.shingle_words, len(codes))
        shingles = word_hashes[: len(codes) - width + 1]
        for offset in range(1, width):
            shingles = (
                splitmix64(shingles) + word_hashes[offset : offset + len(shingles)]
            )
        shingles = np.sort(shingles)
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def sketch_texts(similarity: Similarity, texts: pa.Array) -> tuple[list, list, list]:
    """Return the ``SKETCH_SCHEMA`` columns: the size, 128-bit fingerprint and sketch of each text's shingle set."""
    sets = list(shingle_sets(similarity, texts))
    sketches = [_sketch_in_chunks(similarity, shingles).tobytes() for shingles in sets]
    return list(map(len, sets)), list(map(xxhash.xxh3_128_digest, sets)), sketches


def link_tile(similarity: Similarity, tile: pa.Table) -> pa.Table:
    """Compare a tile's probes with its targets and return each linked node and its component root as ``LINK_SCHEMA``.

    Rows have ``node``, ``text`` and three flags. A ``probe`` is compared with every ``target`` that has a larger node
    id, so each pair belongs to only one tile. ``core`` rows are already connected; they are either probes or targets,
    and are compared with the other side regardless of node order. A pair is checked only if it shares a band and is
    not yet connected, so a group of duplicates costs about one verification per member.
    """
    tile = tile.sort_by([("core", "descending"), ("node", "ascending")])
    nodes, is_probe, is_target, is_core = (
        tile[name].to_numpy() for name in ("node", "probe", "target", "core")
    )
    sets = [
        shingles
        for texts in iter_slices(tile["text"].combine_chunks())
        for shingles in shingle_sets(similarity, texts)
    ]
    sizes = np.array(list(map(len, sets)))
    registers = np.array([_sketch_in_chunks(similarity, shingles) for shingles in sets])
    hash_weights = splitmix64(
        np.arange(1, similarity.band_registers + 1, dtype=np.uint64)
    )
    band_hashes = registers.reshape(len(nodes), similarity.bands, -1) @ hash_weights

    initial_roots = np.where(is_core, 0, np.arange(len(nodes)))
    roots = initial_roots.copy()
    for probe in np.flatnonzero(is_probe):
        is_candidate = (
            is_target
            & (is_core | is_core[probe] | (nodes > nodes[probe]))
            & (roots != roots[probe])
        )
        is_candidate &= 100 * np.minimum(
            sizes, sizes[probe]
        ) >= similarity.percent * np.maximum(sizes, sizes[probe])
        candidates = np.flatnonzero(is_candidate)
        candidates = candidates[
            (band_hashes[candidates] == band_hashes[probe]).any(axis=1)
        ]
        if not len(candidates):
            continue
        likelihood = JointLikelihood(
            registers[probe], sizes[probe], registers[candidates], sizes[candidates]
        )
        is_plausible = likelihood.allows(
            similarity.percent / 100, similarity.miss_chance
        )
        queue = candidates[is_plausible][
            np.argsort(-likelihood.estimate()[is_plausible])
        ]
        batch_size = 1
        while len(queue):
            batch, queue, batch_size = (
                queue[:batch_size],
                queue[batch_size:],
                4 * batch_size,
            )
            matches = batch[
                _meets_jaccard_threshold(
                    sets[probe],
                    [sets[candidate] for candidate in batch],
                    similarity.percent,
                )
            ]
            roots_to_merge = roots[[probe, *matches]]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
            queue = queue[roots[queue] != roots[probe]]

    output_mask = roots != initial_roots
    output_mask[roots[output_mask]] = True
    return pa.table({"node": nodes[output_mask], "other": nodes[roots[output_mask]]})


def _sketch_in_chunks(similarity: Similarity, shingles: np.ndarray) -> np.ndarray:
    chunks = (
        shingles[start : start + _SHINGLES_PER_CHUNK]
        for start in range(0, len(shingles) or 1, _SHINGLES_PER_CHUNK)
    )
    return reduce(
        merge,
        (
            compute_sketch(chunk, similarity.bands * similarity.band_registers)
            for chunk in chunks
        ),
    )


def _meets_jaccard_threshold(
    probe_set: np.ndarray, candidate_sets: Sequence[np.ndarray], percent: int
) -> np.ndarray:
    sizes = np.array(list(map(len, candidate_sets)))
    shingles = np.concatenate(candidate_sets)
    intersection_sizes = segment_sums(
        probe_set.take(np.searchsorted(probe_set, shingles), mode="clip") == shingles,
        lengths_to_offsets(sizes),
    )
    return 100 * intersection_sizes >= percent * (
        len(probe_set) + sizes - intersection_sizes
    )
