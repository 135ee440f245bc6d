"""Deficit round-robin scheduling (Shreedhar and Varghese, 1995) of token queues, computable at any stream position.

In each round, every non-empty queue receives its quantum, sends as many whole tokens as its deficit allows
and carries over the remainder. A queue's sent count and deficit therefore depend only on the number of rounds.
A task can resume the schedule at any window with the exact deficits left by all earlier windows, regardless of
which partitions hold them.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.kernels.arrays import expand_counts

# Fixed-point scale for quanta and deficits, which keeps all sums exact.
CREDITS_PER_TOKEN = 1 << 16
_WINDOW_BATCH_SIZE = 4096


class Pieces(NamedTuple):
    """Document chunks: document index, start token, length, window index and offset within the window."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    window: np.ndarray
    offset: np.ndarray


class RoundRobin:
    """A schedule for queues holding ``totals`` tokens. Each round fills one window as long as no queue is empty.

    A quantum smaller than one token accumulates over several windows. Every quantum is at least one credit,
    so a queue with a zero share is still drained, almost entirely after the others.
    """

    def __init__(
        self, totals: Sequence[int], shares: Sequence[float], window_size: int
    ):
        self.window = window_size
        self.totals = np.array(totals, np.int64)
        quanta = np.rint(
            np.array(shares) / sum(shares) * window_size * CREDITS_PER_TOKEN
        ).astype(np.int64)
        self.quanta = np.maximum(quanta, 1)
        self._rounds_to_drain = -(-self.totals * CREDITS_PER_TOKEN // self.quanta)

    def cut(
        self, queues: np.ndarray, doc_offsets: np.ndarray, lengths: np.ndarray
    ) -> Pieces:
        """Split the documents at ``doc_offsets`` in ``queues`` into chunks. Each window is laid out in queue order."""
        first_window = self._position(queues, doc_offsets) // self.window
        last_window = self._position(queues, doc_offsets + lengths - 1) // self.window
        # Expand a document per token instead of per window if it spans more windows than it has tokens.
        window_counts = last_window - first_window + 1
        documents, steps = expand_counts(np.minimum(window_counts, lengths))
        batches = []
        for i in range(0, len(documents), _WINDOW_BATCH_SIZE):
            document = documents[i : i + _WINDOW_BATCH_SIZE]
            step = steps[i : i + _WINDOW_BATCH_SIZE]
            window = first_window[document] + step
            token = doc_offsets[document] + step
            by_token = window_counts[document] > lengths[document]
            window[by_token] = (
                self._position(queues[document[by_token]], token[by_token])
                // self.window
            )
            bounds, inverse = np.unique([window, window + 1], return_inverse=True)
            before, after = self.sent_before(bounds * self.window)[
                inverse.reshape(2, -1)
            ]
            queue_index = np.arange(len(document)), queues[document]
            start = np.maximum(before[queue_index], doc_offsets[document])
            stop = np.minimum(
                after[queue_index], doc_offsets[document] + lengths[document]
            )
            offset = (after - before).cumsum(axis=1)[queue_index] - (
                after[queue_index] - start
            )
            is_valid = np.where(by_token, start == token, stop > start)
            batches.append(
                np.array(
                    [
                        document,
                        start - doc_offsets[document],
                        stop - start,
                        window,
                        offset,
                    ]
                )[:, is_valid]
            )
        return Pieces(*np.hstack(batches))

    def sent_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has sent before each stream position."""
        rounds = self._whole_rounds(positions)
        sent = self._sent_in(rounds)
        round_tokens = self._sent_in(rounds + 1) - sent
        remaining = positions - sent.sum(axis=1)
        return sent + np.clip(
            remaining[:, None] - (round_tokens.cumsum(axis=1) - round_tokens),
            0,
            round_tokens,
        )

    def _sent_in(self, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue sends in ``rounds`` rounds; leftover credits are its deficit."""
        credits = np.minimum(rounds[:, None], self._rounds_to_drain) * self.quanta
        return np.minimum(credits // CREDITS_PER_TOKEN, self.totals)

    def _position(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Map token offsets within their queues to stream positions."""
        rounds = ((offsets + 1) * CREDITS_PER_TOKEN - 1) // self.quanta[queues]
        order = np.arange(len(self.totals)) - queues[:, None]
        return offsets + (
            self._sent_in(rounds + 1) * (order < 0)
            + self._sent_in(rounds) * (order > 0)
        ).sum(axis=1)

    def _whole_rounds(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of rounds completed by each stream position.

        The stream grows almost linearly until the next queue drains, so interpolation bounds the binary search.
        """
        breakpoints = np.unique([0, *self._rounds_to_drain])
        total_sent = self._sent_in(breakpoints).sum(axis=1)
        margin = self.window + 3 * len(self.totals)
        low = np.interp(positions - margin, total_sent, breakpoints).astype(np.int64)
        high = (
            np.interp(positions + margin, total_sent, breakpoints).astype(np.int64) + 1
        )
        while (high - low > 1).any():
            mid = low + (high - low) // 2
            is_complete = self._sent_in(mid).sum(axis=1) <= positions
            low = np.where(is_complete, mid, low)
            high = np.where(is_complete, high, mid)
        return low
