"""Probability of words over all their segmentations into vocabulary pieces.

A word, with a space before it, can be cut into pieces in many ways. Its probability is the
sum over all of them of the product of piece probabilities, computed by a forward recursion
in log space. Words of equal length are computed together as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x2545F4914F6CDD1D
# Array cells worked on at once, small enough for a processor's cache.
CELLS = 150_000
# Leading bits of a hash that say where in a sorted table its piece would be.
PLACE_BITS = 18


def load_pieces(path: str) -> list[bytes]:
    """Pieces of a sentencepiece vocabulary file in its own order, most useful first; a space marks a word's start.

    Control pieces are left out, as are pieces that span words. All 256 single bytes are in,
    so that any word can be cut.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = dict.fromkeys(
        model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    ordered = [p for p in pieces if p and b" " not in p[1:] and len(p) > 1]
    return ordered + [bytes([b]) for b in range(256)]


class Lattice:
    """Pieces with log probabilities, looked up by hash in one sorted table per piece length."""

    def __init__(self, pieces: list[bytes], logs: np.ndarray):
        self.logs = np.append(logs, -np.inf)
        self.longest = max(map(len, pieces))
        self.tables = {}
        for size in sorted({len(p) for p in pieces}):
            own = np.array([i for i, p in enumerate(pieces) if len(p) == size])
            raw = np.frombuffer(b"".join(pieces[i] for i in own), dtype=np.uint8).reshape(-1, size)
            keys = self._prefixes(raw)[:, -1]
            order = np.argsort(keys)
            keys = keys[order]
            slots, begin, sharing = np.unique(keys >> np.uint64(64 - PLACE_BITS), return_index=True, return_counts=True)
            places = np.full(2**PLACE_BITS, -1, dtype=np.int32)
            places[slots] = begin
            self.tables[size] = places, sharing.max(), keys, own[order]

    @staticmethod
    def _prefixes(raw: np.ndarray) -> np.ndarray:
        """Hash of the first 0, 1, ... bytes of each row; powers of the base weigh the bytes by place."""
        weights = Lattice._powers(raw.shape[1])
        out = np.zeros((raw.shape[0], raw.shape[1] + 1), dtype=np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * weights[1:], axis=1, out=out[:, 1:])
        return out

    @staticmethod
    def _powers(n: int) -> np.ndarray:
        return np.concatenate([[np.uint64(1)], np.full(n, _BASE, dtype=np.uint64)]).cumprod(dtype=np.uint64)

    def _pieces_at(self, raw: np.ndarray) -> np.ndarray:
        """[word, end, length - 1]: number of the piece that ends there with that length, or the last number for none."""
        n, size = raw.shape
        most = min(size, self.longest)
        found = np.full((n, size + 1, most), len(self.logs) - 1, dtype=np.int32)
        prefixes, shift = self._prefixes(raw), _inverse_powers(size)
        for length, (places, most_sharing, keys, numbers) in self.tables.items():
            if length > size:
                break
            # A substring's hash differs from the piece's own by the power of its starting place.
            wanted = (prefixes[:, length:] - prefixes[:, :-length]) * shift[: size - length + 1]
            at = places[wanted >> np.uint64(64 - PLACE_BITS)]
            word, start = np.nonzero(at >= 0)
            wanted, at = wanted[word, start], at[word, start]
            for _ in range(most_sharing - 1):
                at = np.minimum(at + (keys[at] < wanted), len(keys) - 1)
            true = keys[at] == wanted
            found[word[true], start[true] + length, length - 1] = numbers[at[true]]
        return found

    def _forward(self, scores: np.ndarray, last: np.ndarray | None = None) -> np.ndarray:
        """[word, most - 1 + end]: log probability of each word's first bytes over all their segmentations.

        Fills ``last``, if given, with the probability of every piece to be the last one of those bytes.
        """
        n, ends, most = scores.shape
        alpha = np.full((n, ends + most - 1), -np.inf)  # places before the start hold -inf
        alpha[:, most - 1] = 0.0
        for end in range(1, ends):
            ways = alpha[:, end - 1: end + most - 1][:, ::-1] + scores[:, end]
            top = ways.max(axis=1)
            ways = np.exp(ways - top[:, None])
            whole = ways.sum(axis=1)
            alpha[:, end + most - 1] = top + np.log(whole)
            if last is not None:
                np.divide(ways, whole[:, None], out=last[:, end])
        return alpha

    def word_logs(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability over all segmentations."""
        out = np.empty(len(words))
        for rows, raw in _by_length(words):
            out[rows] = self._forward(self.logs[self._pieces_at(raw)])[:, -1]
        return out

    def expected_counts(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """Expected uses of every piece when each word occurs so many times, over all segmentations.

        Going back from the end, each place hands the times it is reached to the pieces that may end there.
        """
        total = np.zeros(len(self.logs))
        for rows, raw in _by_length(words):
            found = self._pieces_at(raw)
            n, ends, most = found.shape
            uses = np.zeros(found.shape)
            self._forward(self.logs[found], uses)
            reached = np.zeros((n, ends + most - 1))
            reached[:, -1] = counts[rows]
            for end in range(ends - 1, 0, -1):
                uses[:, end] *= reached[:, end + most - 1, None]
                reached[:, end - 1: end + most - 1] += uses[:, end, ::-1]
            at = np.flatnonzero(uses)
            total += np.bincount(found.ravel()[at], weights=uses.ravel()[at], minlength=len(total))
        return total[:-1]


def _inverse_powers(n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(n, pow(_BASE, -1, 2**64), dtype=np.uint64)]).cumprod(dtype=np.uint64)


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of equally long words with their bytes, a space first, in arrays of bounded size."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        step = max(1, CELLS // (int(size) + 1) ** 2) if size < 64 else max(1, CELLS // (64 * int(size)))
        for i in range(0, len(rows), step):
            part = rows[i:i + step]
            raw = np.frombuffer(b"".join(b" " + words[r] for r in part), dtype=np.uint8)
            yield part, raw.reshape(len(part), -1)
