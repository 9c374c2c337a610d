"""A Bloom filter over the word windows (n-grams) of a set of texts, used to rule out most texts with no overlap."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from ratingshift.functions.sql import aliased_columns
from ratingshift.llm.batches import list_array, splitmix64, with_text_columns
from ratingshift.sources.scratch import checkpoint_table

# Gives a false positive rate of about six per million windows.
BITS_PER_WINDOW = 32
NUM_PROBES = 8
# The filter is shipped with the tasks, so it is capped at 32 MB. Overfilling adds false positives, never negatives.
MOST_BITS = 2**28

Tokeniser = Callable[[bytes], Sequence[bytes]]


@dataclass(frozen=True, eq=False)
class WindowBloomFilter:
    """A Bloom filter bit array, packed into 64-bit cells, and the window sizes it contains."""

    cells: np.ndarray
    widths: frozenset[int]

    def may_share(self, words: Sequence[bytes]) -> bool:
        """Return whether a text might contain a window in the filter. There are no false negatives."""
        for width, hashes in zip(
            range(1, max(self.widths, default=0) + 1), _windows(words), strict=False
        ):
            if width in self.widths:
                for _ in range(NUM_PROBES):
                    hashes = splitmix64(hashes)
                    bit_indices = hashes % (64 * len(self.cells))
                    hashes = hashes[
                        self.cells[bit_indices // 64] >> (bit_indices % 64) & 1 == 1
                    ]
                if len(hashes):
                    return True
        return False


def build_window_filter(
    texts_df: DataFrame, tokenise: Tokeniser, window_size_fn: Callable[[int], int]
) -> WindowBloomFilter:
    """Build a Bloom filter of all windows in ``text``. ``window_size_fn`` maps a word count to a window size."""

    def compute_probes(content: bytes) -> tuple[int, np.ndarray]:
        words = tokenise(content)
        width = window_size_fn(len(words))
        probes = [
            next(islice(_windows(words), width - 1, None), np.zeros(0, np.uint64))
        ]
        for _ in range(NUM_PROBES):
            probes.append(splitmix64(probes[-1]))
        return width, np.concatenate(probes[1:]).view(np.int64)

    def hash_batch(batch: pa.Array) -> tuple:
        widths, probes = zip(
            *map(compute_probes, batch.cast(pa.binary()).to_pylist()), strict=True
        )
        return widths, list_array(probes)

    hashed_df = with_text_columns(
        texts_df, "text", "width INT, probes ARRAY<BIGINT>", lambda: hash_batch
    )
    hashed_df = checkpoint_table(
        hashed_df.select("width", "probes").filter("size(probes) > 0")
    )
    widths, total_probes = hashed_df.selectExpr(
        "collect_set(width)", "coalesce(sum(size(probes)), 0)"
    ).first()
    # Use a power of two, so that a hash maps to the same bit whether it is read as signed or unsigned.
    num_bits = min(
        2 ** (BITS_PER_WINDOW * total_probes // NUM_PROBES + 63).bit_length(), MOST_BITS
    )

    bit_indices_df = hashed_df.selectExpr("explode(probes) AS probe").selectExpr(
        f"pmod(probe, {num_bits}) AS place"
    )
    cells_df = bit_indices_df.groupBy(*aliased_columns(cell="place DIV 64")).agg(
        *aliased_columns(value="bit_or(shiftleft(1L, int(place % 64)))")
    )
    cell_indices, cell_values = (
        column.to_numpy() for column in cells_df.toArrow().columns
    )
    cells = np.zeros(num_bits // 64, np.int64)
    cells[cell_indices] = cell_values
    return WindowBloomFilter(cells.view(np.uint64), frozenset(widths))


def _windows(words: Sequence[bytes]) -> Iterator[np.ndarray]:
    """Yield the hashes of all unigrams, then all bigrams, and so on."""
    word_hashes = window_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64
    )
    while len(window_hashes):
        yield window_hashes
        word_hashes = word_hashes[1:]
        window_hashes = splitmix64(window_hashes[:-1]) + word_hashes
