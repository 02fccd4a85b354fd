"""Count document tokens under a unigram language model (Kudo 2018)."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lotwise.llm.arrays import run_start_mask, segment_ids, concat_ranges
from lotwise.llm.documents import make_text_udf, sanitise_text, with_struct_fields
from lotwise.llm.texts import SPACE, TextBatch

# Each trie level has a fixed overhead, and too few pre-tokens are longer than this to amortise it.
TRIE_DEPTH = 256
_RESULT_SCHEMA = (
    "n_pre_tokens LONG, n_tokens LONG, best_log_prob DOUBLE, log_likelihood DOUBLE"
)
_FALLBACK_PENALTY = 10.0
# Scores are quantised to this step, so sums are exact and ties don't depend on summation order.
_SCORE_STEP = 2.0**-16

# The token count, best log probability and log likelihood of a prefix.
_Scores = tuple[int, float, float]
# The trie state of each partially matched piece, with the scores at its start position.
_ActiveStates = tuple[tuple[int, _Scores], ...]


@dataclass(frozen=True)
class UnigramModel:
    """A byte trie of the pieces. Edge `i`, encoded as 256 * parent + byte, leads to state `i + 1`."""

    edges: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, log_probs: Mapping[str, float]) -> UnigramModel:
        """Build a model from piece log probabilities, with a low-scoring byte fallback."""
        fallback_score = min(log_probs.values(), default=0.0) - _FALLBACK_PENALTY
        pieces = {bytes([byte]): fallback_score for byte in range(256)}
        pieces |= {piece.encode(): score for piece, score in log_probs.items() if piece}
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        state_ids = {prefix: i for i, prefix in enumerate(sorted_prefixes)}
        edges = np.array(
            [
                256 * state_ids[prefix[:-1]] + prefix[-1]
                for prefix in sorted_prefixes[1:]
            ]
        )
        scores = np.array([pieces.get(prefix, -math.inf) for prefix in sorted_prefixes])
        return cls(edges, np.round(scores / _SCORE_STEP) * _SCORE_STEP)

    def score(self, pre_tokens: TextBatch) -> np.ndarray:
        """Return the pre-tokens' token counts, best log probabilities and log likelihoods as rows.

        Pre-tokens are inserted into a trie one level at a time. Each node inherits its parent's
        partially matched pieces, along with the forward scores at their start positions, so a
        prefix is scored only once regardless of how many pre-tokens share it.
        """
        symbols = pre_tokens.symbols()
        lengths = np.diff(pre_tokens.offsets)
        results = np.zeros((3, len(lengths)))
        for row in np.flatnonzero(lengths > TRIE_DEPTH):
            start, stop = pre_tokens.offsets[row : row + 2]
            results[:, row] = self._score_path(pre_tokens.data[start:stop])

        pending = np.flatnonzero(lengths <= TRIE_DEPTH)
        node = np.zeros(len(pending), np.int64)
        states = np.zeros(1, np.int64)
        start_scores = np.zeros((3, 1))
        offsets = np.array([0, 1])
        for depth in range(lengths[pending].max(initial=0)):
            edge_keys = 256 * node + symbols[pre_tokens.offsets[pending] + depth]
            edge_keys, node = np.unique(edge_keys, return_inverse=True)
            n_active = np.diff(offsets)[edge_keys >> 8]
            source = concat_ranges(offsets[edge_keys >> 8], n_active)
            child = np.repeat(np.arange(len(edge_keys)), n_active)
            matched, states = self._advance(states[source], (edge_keys & 255)[child])
            start_scores = start_scores.take(source[matched], axis=1)
            child = child[matched]

            node_starts = np.flatnonzero(run_start_mask(child))
            forward = _forward_step(
                start_scores, self.scores[states], child, node_starts
            )
            is_done = lengths[pending] == depth + 1
            results[:, pending[is_done]] = forward[:, node[is_done]]
            pending, node = pending[~is_done], node[~is_done]
            states = np.insert(states, node_starts, 0)
            start_scores = np.insert(start_scores, node_starts, forward, axis=1)
            offsets = np.append(node_starts + np.arange(len(node_starts)), len(states))
        return results

    def seams(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the split points in the given ascending spans: positions that no piece crosses.

        Every segmentation has a token boundary there, so the parts can be scored separately and
        their scores summed.
        """
        positions = concat_ranges(starts, stops - starts)
        limits = np.repeat(stops, stops - starts)
        match_ends = positions + 1
        pending = np.arange(len(positions))
        states = np.zeros(len(positions), np.int64)
        depth = 0
        while len(pending):
            matched, states = self._advance(states, symbols[positions[pending] + depth])
            pending, depth = pending[matched], depth + 1
            full_matches = pending[np.isfinite(self.scores[states])]
            match_ends[full_matches] = positions[full_matches] + depth
            has_more = positions[pending] + depth < limits[pending]
            pending = pending[has_more]
            states = states[has_more]
        return positions[np.maximum.accumulate(match_ends) == positions + 1] + 1

    def _advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the states with an edge for their symbol, and their next states."""
        edge_keys = 256 * states + symbols
        edge_idx = np.searchsorted(self.edges, edge_keys)
        matched = np.flatnonzero(self.edges.take(edge_idx, mode="clip") == edge_keys)
        return matched, edge_idx[matched] + 1

    @cached_property
    def _moves(self) -> dict[int, tuple[int, float]]:
        """The transition table, mapping each edge to its target state and that state's score."""
        return dict(zip(self.edges.tolist(), enumerate(self.scores[1:].tolist(), 1)))

    def _score_path(self, pre_token: bytes) -> np.ndarray:
        """Score a single pre-token block by block, using the same recurrence as `score`.

        Results are memoised because periodic text soon repeats a block.
        """
        cached_walk = lru_cache(maxsize=2**10)(self._walk)
        scores = np.zeros(3)
        active = ()
        for start in range(0, len(pre_token), TRIE_DEPTH):
            delta, active = cached_walk(active, pre_token[start : start + TRIE_DEPTH])
            scores += delta
        return scores

    def _walk(
        self, active: _ActiveStates, block: bytes
    ) -> tuple[_Scores, _ActiveStates]:
        """Return a block's score delta and the active states, with scores relative to its end."""
        transitions, forward = self._moves, (0, 0.0, 0.0)
        for byte in block:
            prev_active, active, candidates, totals = (
                [(0, forward), *active],
                [],
                [],
                [],
            )
            for state, start_scores in prev_active:
                if transition := transitions.get(256 * state + byte):
                    state, score = transition
                    active.append((state, start_scores))
                    candidates.append((start_scores[1] + score, -start_scores[0]))
                    totals.append(start_scores[2] + score)
            (best, neg_n_tokens), max_total = max(candidates), max(totals)
            forward = (
                1 - neg_n_tokens,
                best,
                max_total + math.log(sum([math.exp(t - max_total) for t in totals])),
            )
        return forward, tuple(
            (
                state,
                (
                    n_tokens - forward[0],
                    best - forward[1],
                    round(total - forward[2], 9),
                ),
            )
            for state, (n_tokens, best, total) in active
        )


def _forward_step(
    start_scores: np.ndarray,
    piece_scores: np.ndarray,
    node: np.ndarray,
    node_starts: np.ndarray,
) -> np.ndarray:
    """Compute each node's scores over the pieces ending there, breaking ties by fewest tokens."""
    n_tokens = start_scores[0] + 1
    path_scores = start_scores[1] + piece_scores
    total = start_scores[2] + piece_scores
    best = np.maximum.reduceat(path_scores, node_starts)
    min_tokens = np.minimum.reduceat(
        np.where(path_scores == best[node], n_tokens, np.inf), node_starts
    )
    return np.array([min_tokens, best, np.logaddexp.reduceat(total, node_starts)])


def read_pieces(path: str) -> dict[str, float]:
    """Read the non-special pieces and their scores from a SentencePiece model, in id order."""
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    return {
        model.id_to_piece(piece_id).replace("▁", " "): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    }


def zipf_scores(pieces: Mapping[str, float]) -> dict[str, float]:
    """Assign Zipf's-law log probabilities to a vocabulary that only ranks its pieces, like BPE."""
    total = math.fsum(1 / rank for rank in range(1, len(pieces) + 1))
    return {piece: -math.log(rank * total) for rank, piece in enumerate(pieces, 1)}


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add `n_tokens` and `best_log_prob` for each text's most likely (Viterbi) segmentation.

    Also adds `n_pre_tokens` and `log_likelihood`, which sums over all segmentations. As in
    SentencePiece, a space is prepended to each text. A new pre-token starts at each run of spaces
    and line feeds. Each batch of documents builds its own trie of distinct pre-tokens, so no
    shuffle is needed. Long pre-tokens, as in Chinese text, are split only at positions that no
    piece crosses, so counts remain exact.

    Ties between equally likely segmentations are broken by fewest tokens. Null and empty texts
    produce zeros, and duplicate rows produce identical results. Long texts are not truncated. An
    empty input returns no rows. Other columns pass through unless an output column shares their
    name.
    """

    def score_batch(column: pa.Array) -> dict:
        texts = TextBatch.of(column)
        is_start = _pre_token_start_mask(texts)
        bounds = np.flatnonzero(is_start)
        long_idx = np.flatnonzero(np.diff(bounds) > TRIE_DEPTH)
        is_start[
            model.seams(texts.symbols(), bounds[long_idx], bounds[long_idx + 1])
        ] = True
        part_bounds = np.flatnonzero(is_start)
        codes, dictionary = TextBatch(texts.data, part_bounds).numbered()
        row = segment_ids(np.searchsorted(part_bounds, texts.offsets))
        n_tokens, best, total = (
            np.bincount(row, metric[codes], len(column))
            for metric in model.score(TextBatch.of(dictionary))
        )
        return {
            "n_pre_tokens": np.diff(np.searchsorted(bounds, texts.offsets)),
            "n_tokens": n_tokens,
            "best_log_prob": best,
            "log_likelihood": total,
        }

    prefixed_text = F.when(
        F.octet_length("text") > 0, F.concat(F.lit(" "), sanitise_text())
    ).otherwise("")
    return with_struct_fields(
        docs, make_text_udf(score_batch, _RESULT_SCHEMA)(prefixed_text)
    )


def _pre_token_start_mask(texts: TextBatch) -> np.ndarray:
    symbols = texts.symbols()
    is_whitespace = (symbols == SPACE) | (symbols == ord("\n"))
    is_start = np.append(is_whitespace & ~np.roll(is_whitespace, 1), True)
    is_start[texts.offsets] = True
    return is_start
