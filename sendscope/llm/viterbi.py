"""Vectorized streaming Viterbi segmentation of a batch of strings.

Each string occupies a *lane*, and all lanes advance by one character per step. A lane's window
consists of its active matches (pieces that have started and could still complete), so it never
exceeds the longest piece. Once the backpointer paths of all active matches converge on one
boundary, later input cannot change the segmentation before it, so those ids are committed and
their backpointers discarded. Paths always converge between two characters that are not adjacent in
any piece, so long strings are split there and each part is decoded in its own lane.

A unigram model scores a path as the sum of its piece scores. For a BPE model, that sum would give
different ids than applying the merges. However, BPE produces the only sequence in which every
adjacent pair of pieces would also stay separate if encoded in isolation (Berglund and van der
Merwe, 2023). A BPE path therefore scores zero if all adjacent pairs are compatible, and negative
infinity otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

LANES = 4096
CACHED_PAIR_BITS = 20
CODE_POINTS = 0x110000

# A unigram model scores an unknown character as its lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Merges:
    """BPE merge history of each piece: the merge score and first and last symbols at each step."""

    steps: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    pairs: pd.Index
    pair_scores: np.ndarray

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges, and return True where no merge crosses their boundary.

        The highest-scoring merge is applied first, and ties go to the leftmost.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        left_step = right_step = np.zeros(len(left), np.int64)
        while len(pair_idx):
            boundary_key = (
                np.int64(self.tails[left, left_step]) << 32
                | self.heads[right, right_step]
            )
            boundary_score = self.pair_scores[self.pairs.get_indexer(boundary_key)]
            left_score = self.steps[left, left_step]
            right_score = self.steps[right, right_step]
            crosses = (boundary_score > left_score) & (boundary_score >= right_score)
            is_compatible[pair_idx[crosses]] = False
            pending = ~crosses & (np.maximum(left_score, right_score) > -np.inf)
            left_step = (left_step + (left_score >= right_score))[pending]
            right_step = (right_step + (left_score < right_score))[pending]
            pair_idx = pair_idx[pending]
            left = left[pending]
            right = right[pending]
        return is_compatible


@dataclass(frozen=True)
class Lattice:
    """A trie of the vocabulary pieces and the data needed to score them. Node 0 is the root.

    `joints` holds the character bigrams that occur in at least one piece.
    """

    edges: pd.Index
    joints: pd.Index
    piece_at: np.ndarray
    depths: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    unknown: int
    merges: Merges | None


def unigram_lattice(
    ids: Mapping[str, int], scores: Sequence[float], unknown: int
) -> Lattice:
    weights = np.array(scores)
    weights[unknown] = weights[list(ids.values())].min() - UNKNOWN_PENALTY
    return _build_lattice(ids, weights, unknown, None)


def merge_lattice(
    ids: Mapping[str, int], scores: Sequence[float], unknown: int
) -> Lattice:
    shape = len(scores), max(map(len, ids))
    steps = np.full(shape, -np.inf, np.float32)
    heads, tails = np.full((2, *shape), unknown, np.int32)
    score_by_piece = {piece: scores[piece_id] for piece, piece_id in ids.items()}
    reachable, pairs = {}, {}
    for piece, piece_id in ids.items():
        for split in range(1, len(piece)):
            if piece[:split] in ids and piece[split:] in ids:
                pairs[ids[piece[:split]] << 32 | ids[piece[split:]]] = score_by_piece[
                    piece
                ]
        symbols = list(piece)
        for step in range(len(piece)):
            heads[piece_id, step], tails[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            merge_scores = [
                score_by_piece.get(a + b, -np.inf) for a, b in pairwise(symbols)
            ]
            if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                break
            steps[piece_id, step], pos = best_score, merge_scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        if len(symbols) == 1:
            reachable[piece] = piece_id
    # Looking up a missing pair returns index -1, which selects the trailing -inf sentinel.
    pair_scores = np.array([*pairs.values(), -np.inf], np.float32)
    merges = Merges(
        steps, heads, tails, pd.Index(list(pairs), dtype=np.int64), pair_scores
    )
    return _build_lattice(reachable, np.zeros(len(scores)), unknown, merges)


def _build_lattice(
    ids: Mapping[str, int], scores: np.ndarray, unknown: int, merges: Merges | None
) -> Lattice:
    prefixes = sorted({piece[:end] for piece in ids for end in range(len(piece) + 1)})
    nodes = {prefix: node for node, prefix in enumerate(prefixes)}
    edges = [
        nodes[prefix[:-1]] * CODE_POINTS + ord(prefix[-1]) for prefix in prefixes[1:]
    ]
    lengths = np.ones(len(scores), np.int64)
    lengths[list(ids.values())] = [len(piece) for piece in ids]
    piece_at = np.array([ids.get(prefix, -1) for prefix in prefixes])
    depths = np.array([len(prefix) for prefix in prefixes])
    bigrams = {
        ord(a) * CODE_POINTS + ord(b) for piece in ids for a, b in pairwise(piece)
    }
    bigram_index = pd.Index(sorted(bigrams), dtype=np.int64)
    return Lattice(
        pd.Index(edges),
        bigram_index,
        piece_at,
        depths,
        lengths,
        scores,
        unknown,
        merges,
    )


class Segmenter:
    """Segments strings into pieces, with a fixed-size cache of pair compatibility results."""

    def __init__(self, lattice: Lattice) -> None:
        self.lattice = lattice
        self.widest_backlog = self.steps = 0
        self._cached_pairs = np.full(2**CACHED_PAIR_BITS, -1)
        self._cached_weights = np.zeros(2**CACHED_PAIR_BITS, np.float32)

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece that ends at each code point, or -1 if none does."""
        piece_ids = np.full(len(code_points), -1, np.int32)
        bigrams = code_points[:-1].astype(np.int64) * CODE_POINTS + code_points[1:]
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = self.lattice.joints.get_indexer(bigrams) < 0
        is_boundary[offsets] = True
        offsets = np.flatnonzero(is_boundary)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), LANES):
            batch_idx = longest_first[batch_start : batch_start + LANES]
            decoder = _StreamingDecoder(
                self, code_points, offsets[batch_idx], lengths[batch_idx]
            )
            while decoder.position < decoder.lengths[0]:
                # Back off convergence checks as the backlog grows, to keep the runtime linear.
                decoder.advance(max(self.lattice.lengths.max(), len(decoder.pointers)))
                self.widest_backlog = max(self.widest_backlog, len(decoder.pointers))
                decoder.commit(piece_ids)
            self.steps += decoder.position
        return piece_ids

    def weights(self, prev_piece: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Return the transition score for appending each `piece` to a path ending in `prev_piece`."""
        if self.lattice.merges is None:
            return self.lattice.scores[piece]
        pair_key = prev_piece << 32 | piece
        slot = (
            pair_key.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - CACHED_PAIR_BITS
        ).view(np.int64)
        weights = self._cached_weights[slot]
        if len(misses := np.flatnonzero(self._cached_pairs[slot] != pair_key)):
            is_compatible = self.lattice.merges.compatible(
                prev_piece[misses], piece[misses]
            )
            weights[misses] = np.where(is_compatible, 0, -np.inf)
            self._cached_pairs[slot[misses]] = pair_key[misses]
            misses = misses[self._cached_pairs[slot[misses]] == pair_key[misses]]
            self._cached_weights[slot[misses]] = weights[misses]
        return weights


class _StreamingDecoder:
    """Decodes lanes in lockstep, longest first. `pointers` has one row per uncommitted boundary."""

    def __init__(
        self,
        segmenter: Segmenter,
        code_points: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        self.weights = segmenter.weights
        self.lattice = segmenter.lattice
        self.points = code_points
        self.starts = starts
        self.lengths = lengths
        self.position = 0
        self.committed = np.zeros(len(starts), np.int64)
        self.pointers = np.zeros((0, len(starts)), np.int64)
        # Last piece and score of the best path to each lane's current boundary.
        self.last = np.full(len(starts), self.lattice.unknown)
        self.best = np.zeros(len(starts))
        # Active matches: lane, trie node, and the best path's last piece and score at the match start.
        self.lane = self.node = self.before = np.zeros(0, np.int64)
        self.score = np.zeros(0)

    def advance(self, steps: int) -> None:
        positions = np.arange(
            self.position, min(self.position + steps, self.lengths[0])
        )
        active_counts = np.searchsorted(-self.lengths, -positions)
        rows = np.zeros((len(positions), active_counts[0]), np.int64)
        for row, n_lanes in zip(rows, active_counts, strict=True):
            self._step(n_lanes)
            row[:n_lanes] = self.last
        self.pointers = np.vstack([self.pointers[:, : active_counts[0]], rows])

    def _step(self, n_lanes: int) -> None:
        """Consume one character in the first `n_lanes` lanes, and select the best piece ending there."""
        continuing = np.flatnonzero(self.lane < n_lanes)
        lane = np.concatenate([np.arange(n_lanes), self.lane[continuing]])
        node = np.concatenate([np.zeros(n_lanes, np.int64), self.node[continuing]])
        prev_piece = np.concatenate([self.last[:n_lanes], self.before[continuing]])
        score = np.concatenate([self.best[:n_lanes], self.score[continuing]])

        character = self.points[self.starts[:n_lanes] + self.position]
        node = self.lattice.edges.get_indexer(node * CODE_POINTS + character[lane]) + 1
        piece = self.lattice.piece_at[node]
        piece[:n_lanes][piece[:n_lanes] < 0] = self.lattice.unknown

        completed = np.flatnonzero(piece >= 0)
        completed_lane = lane[completed]
        piece = piece[completed]
        path_score = score[completed] + self.weights(prev_piece[completed], piece)
        self.last, self.best = np.empty(n_lanes, np.int64), np.full(n_lanes, -np.inf)
        np.maximum.at(self.best, completed_lane, path_score)
        best_idx = np.flatnonzero(path_score == self.best[completed_lane])
        self.last[completed_lane[best_idx]] = piece[best_idx]

        active = np.flatnonzero(node > 0)
        self.lane, self.node = lane[active], node[active]
        self.before, self.score = prev_piece[active], score[active]
        self.position += 1

    def commit(self, piece_ids: np.ndarray) -> None:
        """Write each lane's pieces up to its convergence point, and discard their backpointers."""
        convergence = self._convergence()
        lane = np.arange(len(convergence))
        boundary = convergence
        while len(pending := np.flatnonzero(boundary > self.committed[lane])):
            lane, boundary = lane[pending], boundary[pending]
            piece = self._piece_before(lane, boundary)
            piece_ids[self.starts[lane] + boundary - 1] = piece
            boundary = boundary - self.lattice.lengths[piece]
        self.committed = convergence
        min_committed = convergence[
            self.lengths[: len(convergence)] > self.position
        ].min(initial=self.position)
        self.pointers = self.pointers[
            len(self.pointers) - (self.position - min_committed) :
        ]

    def _convergence(self) -> np.ndarray:
        """Return each lane's last boundary shared by all surviving paths. Finished lanes have one path."""
        lanes = np.arange(self.pointers.shape[1])
        convergence = np.minimum(self.lengths[lanes], self.position)
        unfinished = self.lengths[self.lane] > self.position
        lane = np.concatenate([lanes, self.lane[unfinished]])
        match_starts = self.position - self.lattice.depths[self.node[unfinished]]
        boundary = np.concatenate([convergence, match_starts])
        while True:
            np.minimum.at(convergence, lane, boundary)
            ahead = np.flatnonzero(boundary > convergence[lane])
            if not len(ahead):
                return convergence
            piece = self._piece_before(lane[ahead], boundary[ahead])
            boundary[ahead] -= self.lattice.lengths[piece]

    def _piece_before(self, lane: np.ndarray, boundary: np.ndarray) -> np.ndarray:
        return self.pointers[boundary - self.position - 1, lane]
