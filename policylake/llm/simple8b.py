"""Simple-8b codec for 32-bit ids, based on Anh and Moffat, "Index compression using 64-bit words".

The top four bits of a word select how many ids are packed into the other 60. No word spans two
blocks of BLOCK_SIZE ids, so encoding is vectorized across blocks and any range can be decoded
independently. An id with a much larger bit width than its neighbours is escaped: its slot holds 0,
and its position and value are stored in the block's escape list.

Encoded layout, little-endian and padded to a multiple of eight bytes:

    uint64                                   number of ids
    (uint32, uint32) x (blocks + 1)          each block's word offset and escape offset
    uint64 x words
    (uint16 place, uint32 id) x escapes      followed by padding
"""

import numpy as np

BLOCK_SIZE = 512
# Ids per word and bits per id, indexed by selector.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_ESCAPE_DTYPE = np.dtype([("place", "<u2"), ("id", "<u4")])
_COUNTS = np.array(COUNTS)
# For each position in a block, the first selector that does not cross the block boundary.
_FIRST_SELECTOR = np.argmax(
    _COUNTS <= np.arange(BLOCK_SIZE, 0, -1)[:, None], axis=1
).astype(np.uint8)


def encode(ids: np.ndarray) -> bytes:
    """Encode ids in the range 0 to 2**32 - 1."""
    values = ids.astype(np.uint64)
    if values.max(initial=0) >> 32:
        raise ValueError("ids must lie between 0 and 2**32 - 1")
    # The exponent of 2 * id + 1 as a double is the id's bit width.
    widths = (((2.0 * ids + 1).view(np.int64) >> 52) - 1023).astype(np.uint8)
    outlier_idx = _find_outliers(widths)
    escapes = np.empty(len(outlier_idx), _ESCAPE_DTYPE)
    escapes["place"], escapes["id"] = outlier_idx % BLOCK_SIZE, ids[outlier_idx]
    values[outlier_idx] = widths[outlier_idx] = 0

    selectors = _choose_densest_selectors(widths)
    word_starts = _find_word_starts(selectors)
    words = np.empty(len(word_starts), "<u8")
    for selector, word_idx in _group_by_selector(selectors[word_starts]):
        packed = np.full(len(word_idx), selector << 60, np.uint64)
        starts = word_starts[word_idx]
        for slot in range(COUNTS[selector] if WIDTHS[selector] else 0):
            packed |= values[slot:][starts] << slot * WIDTHS[selector]
        words[word_idx] = packed

    boundaries = np.arange(0, len(ids) + BLOCK_SIZE, BLOCK_SIZE)
    offsets = np.stack(
        [
            np.searchsorted(word_starts, boundaries),
            np.searchsorted(outlier_idx, boundaries),
        ],
        axis=1,
    )
    sections = (np.array(len(ids), "<u8"), offsets.astype("<u4"), words, escapes)
    return b"".join(section.tobytes() for section in sections) + bytes(
        -escapes.nbytes % 8
    )


def decode(encoded: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids in [start, stop), by default all. Only overlapping blocks are unpacked."""
    total = int.from_bytes(encoded[:8], "little")
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.empty(0, "<u4")
    offsets = np.frombuffer(
        encoded, "<u4", 2 * (-(-total // BLOCK_SIZE) + 1), 8
    ).reshape(-1, 2)
    words = np.frombuffer(encoded, "<u8", offsets[-1, 0], 8 + offsets.nbytes)
    escapes = np.frombuffer(
        encoded, _ESCAPE_DTYPE, offsets[-1, 1], 8 + offsets.nbytes + words.nbytes
    )

    offsets = offsets[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1]
    words = words[offsets[0, 0] : offsets[-1, 0]]
    escapes = escapes[offsets[0, 1] : offsets[-1, 1]]
    selectors = (words >> 60).astype(np.uint8)
    ends = np.cumsum(_COUNTS[selectors])
    ids = np.zeros(ends[-1], np.uint64)
    for selector, word_idx in _group_by_selector(selectors):
        packed = words[word_idx]
        starts = ends[word_idx] - COUNTS[selector]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector] if width else 0):
            ids[slot:][starts] = packed >> slot * width & (1 << width) - 1
    escape_blocks = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets[:, 1]))
    ids[escape_blocks * BLOCK_SIZE + escapes["place"]] = escapes["id"]
    return ids[start % BLOCK_SIZE :][: stop - start].astype("<u4")


def _find_outliers(widths: np.ndarray) -> np.ndarray:
    """Locate ids worth escaping: over 3x the bit width of the three neighbours on each side."""
    padded = np.pad(widths, 3)
    neighbour_max = np.maximum.reduce(
        [padded[i : i + len(widths)] for i in (0, 1, 2, 4, 5, 6)]
    )
    return np.flatnonzero(widths > 3 * np.maximum(neighbour_max, 2))


def _choose_densest_selectors(widths: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most ids starting at each position."""
    size = len(widths)
    selectors = np.full(size, 15, np.uint8)
    max_widths = np.pad(widths, (0, COUNTS[0]), constant_values=255)
    # Ids that fit a selector also fit all later ones, so counting the selectors that fit is enough.
    for selector in range(14, -1, -1):
        extra_ids = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:-extra_ids], max_widths[extra_ids:])
        fits = max_widths[:size] <= WIDTHS[selector]
        if not fits.any():
            break
        selectors -= fits
    return np.maximum(
        selectors, np.tile(_FIRST_SELECTOR, size // BLOCK_SIZE + 1)[:size]
    )


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first id, using a greedy scan vectorized across blocks."""
    is_word_start = np.zeros(len(selectors), bool)
    cursors = np.arange(0, len(selectors), BLOCK_SIZE)
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + _COUNTS[selectors[cursors]]
        cursors = cursors[(cursors & BLOCK_SIZE - 1 != 0) & (cursors < len(selectors))]
    return np.flatnonzero(is_word_start)


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    distinct_selectors = np.flatnonzero(np.bincount(selectors)).tolist()
    return [
        (selector, np.flatnonzero(selectors == selector))
        for selector in distinct_selectors
    ]
