"""An adaptive context-mixing range coder for one block of token ids.

Three models predict each id. Order 0 tracks the frequency of every id seen so far. Orders 1 and 2 predict the most
likely id from the previous one or two ids, each with a confidence. The range coder narrows its interval using a
mixture of the three; the mixing weights depend on the two confidences and are learned online within the block.

The block is split into lanes that advance in lockstep and share the models, so numpy can vectorize each step across
lanes. Models are reset for every block and all arithmetic is on integers, so decoding is identical on any machine.
"""

import struct
import zlib

import numpy as np

from placewise.llm.arrays import lengths_to_offsets, sorted_distinct

_IDS_PER_LANE = 512
_FREQUENCY_BITS = 18
_WEIGHT_BITS = 10
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_PAIR_SLOTS = 1 << 16
_CONFIDENCE_BITS = 2
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_REFRESH_STEPS = 64
_WORD = 1 << 32

# Number of ids, then the size in bytes of the compressed alphabet (the distinct ids).
_HEADER = struct.Struct("<QI")


def encode(ids: np.ndarray) -> bytes:
    """Compress unsigned 32-bit ids, of which at most 2^18 may be distinct."""
    if not len(ids):
        return _HEADER.pack(0, 0)
    alphabet, symbols = _dictionary_encode(ids)
    lanes, steps = _lane_shape(len(ids))
    symbols_by_step = (
        np.pad(symbols, (0, lanes * steps - len(ids)), "edge")
        .reshape(lanes, steps)
        .T.copy()
    )
    model = _MixtureModel(len(alphabet), lanes)
    encoder = _RangeEncoder(lanes, steps)
    for row in symbols_by_step:
        model.predict()
        encoder.narrow(*model.observe(row.astype(np.int64)))
    compressed_alphabet = zlib.compress(
        np.diff(alphabet, prepend=0).astype("<u4").tobytes()
    )
    return (
        _HEADER.pack(len(ids), len(compressed_alphabet))
        + compressed_alphabet
        + encoder.finish()
    )


def decode(block: bytes) -> np.ndarray:
    """Decompress a block produced by ``encode`` into the original ids."""
    n_ids, alphabet_bytes = _HEADER.unpack_from(block)
    if not n_ids:
        return np.zeros(0, np.uint32)
    payload_offset = _HEADER.size + alphabet_bytes
    alphabet = np.frombuffer(
        zlib.decompress(block[_HEADER.size : payload_offset]), "<u4"
    ).cumsum(dtype=np.uint32)
    lanes, steps = _lane_shape(n_ids)
    model = _MixtureModel(len(alphabet), lanes)
    decoder = _RangeDecoder(block[payload_offset:], lanes)
    ids_by_step = np.empty((steps, lanes), np.uint32)
    for row in ids_by_step:
        model.predict()
        symbols = model.symbols_at(decoder.targets())
        decoder.narrow(*model.observe(symbols))
        row[:] = alphabet.take(symbols)
    return ids_by_step.T.ravel()[:n_ids]


def _lane_shape(n_ids: int) -> tuple[int, int]:
    lanes = -(-n_ids // _IDS_PER_LANE)
    return lanes, -(-n_ids // lanes)


def _dictionary_encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if ids.max() < 1 << _FREQUENCY_BITS:
        present = np.bincount(ids) > 0
        return np.flatnonzero(present), (np.cumsum(present, dtype=np.int32) - 1)[ids]
    alphabet = sorted_distinct(ids)
    if len(alphabet) > 1 << _FREQUENCY_BITS:
        raise ValueError(
            f"a block holds {len(alphabet)} distinct ids, more than {1 << _FREQUENCY_BITS}"
        )
    return alphabet, np.searchsorted(alphabet, ids)


class _SuccessorPredictor:
    """Predicts the next symbol per context by streaming majority vote, with a saturating confidence counter."""

    # Confidence transition table, indexed by 2 * confidence + (1 if the prediction was correct).
    _NEXT = np.array([0, 1, 0, 2, 1, 3, 2, 3])

    def __init__(self, n_contexts: int, lanes: int):
        self._entries = np.zeros(n_contexts, np.int64)
        self.context = np.zeros(lanes, np.int64)

    def predict(self) -> None:
        entries = self._entries.take(self.context)
        self.symbol, self.confidence = (
            entries >> _CONFIDENCE_BITS,
            entries & _MAX_CONFIDENCE,
        )

    def learn(self, symbols: np.ndarray, is_hit: np.ndarray) -> None:
        candidates = self.symbol + (symbols - self.symbol) * (self.confidence == 0)
        self._entries.put(
            self.context,
            candidates << _CONFIDENCE_BITS
            | self._NEXT.take(2 * self.confidence + is_hit),
        )


class _MixtureModel:
    """Models each lane's next symbol as scaled order-0 frequencies plus a point mass (spike) for each prediction."""

    def __init__(self, n_symbols: int, lanes: int):
        self._orders = _SuccessorPredictor(n_symbols, lanes), _SuccessorPredictor(
            _PAIR_SLOTS, lanes
        )
        self._counts = np.ones(n_symbols, np.int64)
        # A mixer state packs both confidences and whether the predictions agree. Credit is tracked per order and state.
        self._visits = np.full(2 << 2 * _CONFIDENCE_BITS, 4, np.int64)
        self._credit = np.full((2, len(self._visits)), 1 << _WEIGHT_BITS, np.int64)
        self._step = 0

    def predict(self) -> None:
        """Look up the predictions and their weights for the next step."""
        if self._step % _REFRESH_STEPS == 0 or self._step.bit_count() == 1:
            self._refresh()
        order1, order2 = self._orders
        order1.predict()
        order2.predict()
        self._state = (
            order1.confidence << _CONFIDENCE_BITS | order2.confidence
        ) << 1 | (order1.symbol == order2.symbol)
        self._spikes = [masses.take(self._state) for masses in self._spike_masses]
        self._scale = (
            (1 << _TOTAL_BITS) - self._spikes[0] - self._spikes[1]
        ) >> _FREQUENCY_BITS

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain the targets, by order-0 lookup after subtracting both spikes."""
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        (order1, order2), (order1_spike, order2_spike) = self._orders, self._spikes
        order1_start = self._scale * self._starts.take(order1.symbol) + order2_spike * (
            order2.symbol < order1.symbol
        )
        targets = np.maximum(np.minimum(targets, order1_start), targets - order1_spike)
        order2_start = self._scale * self._starts.take(order2.symbol)
        targets = np.maximum(np.minimum(targets, order2_start), targets - order2_spike)
        return self._symbol_at.take(targets // self._scale).astype(np.int64)

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the observed symbols and return the start and size of their pre-update intervals."""
        start = self._scale * self._starts.take(symbols)
        size = self._scale * self._frequencies.take(symbols)
        hit_masks = [predictor.symbol == symbols for predictor in self._orders]
        for predictor, spike, is_hit in zip(self._orders, self._spikes, hit_masks):
            start += spike * (predictor.symbol < symbols)
            size += spike * is_hit
            predictor.learn(symbols, is_hit)
        for credit, spike, is_hit in zip(self._credit, self._spikes, hit_masks):
            lane_ids = is_hit.nonzero()[0]
            np.add.at(
                credit,
                self._state.take(lane_ids),
                (spike.take(lane_ids) << _WEIGHT_BITS) // size.take(lane_ids),
            )
        np.add.at(self._visits, self._state, 1)
        np.add.at(self._counts, symbols, 8)
        order1, order2 = self._orders
        order1.context, order2.context = symbols, (order1.context * 40503 + symbols) & (
            _PAIR_SLOTS - 1
        )
        self._step += 1
        return start.view(np.uint64), size.view(np.uint64)

    def _refresh(self) -> None:
        remaining_mass = (1 << _FREQUENCY_BITS) - len(self._counts)
        self._frequencies = 1 + self._counts * remaining_mass // self._counts.sum()
        self._starts = lengths_to_offsets(self._frequencies)
        self._symbol_at = None
        weights = (
            self._credit * ((1 << _WEIGHT_BITS) - 1) // (self._visits << _WEIGHT_BITS)
        )
        self._spike_masses = weights << _FREQUENCY_BITS


class _RangeEncoder:
    """Keeps a 64-bit interval per lane and renormalizes by emitting a 32-bit word when its width drops below 2^32."""

    def __init__(self, lanes: int, steps: int):
        self._low = np.zeros(lanes, np.uint64)
        self._width = np.full(lanes, _WORD * _WORD - 1, np.uint64)
        self._carry = np.zeros(lanes, bool)
        self._words = np.zeros((lanes, steps + 2), np.uint32)
        self._carries = np.zeros(self._words.shape, bool)
        self._first = np.arange(lanes) * (steps + 2)
        self._next = self._first.copy()

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        unit = self._width >> _TOTAL_BITS
        increment = unit * start
        self._low += increment
        self._carry |= self._low < increment
        self._width = unit * size
        self._shed((self._width < _WORD).nonzero()[0])

    def finish(self) -> bytes:
        """Flush all lanes, propagate carries, and return the per-lane word counts followed by the words."""
        for _ in range(2):
            self._shed(np.arange(len(self._low)))
        lengths = self._next - self._first
        is_used = np.arange(self._words.shape[1]) < lengths[:, None]
        words = self._words[is_used]
        carry_indices = np.flatnonzero(self._carries[is_used]) - 1
        while len(carry_indices):
            words[carry_indices] += 1
            carry_indices = carry_indices[words[carry_indices] == 0] - 1
        return lengths.astype("<u2").tobytes() + words.astype("<u4").tobytes()

    def _shed(self, lane_ids: np.ndarray) -> None:
        low = self._low[lane_ids]
        offsets = self._next[lane_ids]
        self._words.put(offsets, low >> 32)
        self._carries.put(offsets, self._carry[lane_ids])
        self._low[lane_ids], self._next[lane_ids], self._carry[lane_ids] = (
            low << 32,
            offsets + 1,
            False,
        )
        self._width[lane_ids] <<= 32


class _RangeDecoder:
    """Mirrors the encoder's intervals, keeping each lane's code relative to the start of its interval."""

    def __init__(self, payload: bytes, lanes: int):
        self._words = np.frombuffer(payload, "<u4", offset=2 * lanes).astype(np.uint64)
        lane_starts = lengths_to_offsets(np.frombuffer(payload, "<u2", lanes))[:-1]
        self._code = self._words[lane_starts] << 32 | self._words[lane_starts + 1]
        self._next = lane_starts + 2
        self._width = np.full(lanes, _WORD * _WORD - 1, np.uint64)

    def targets(self) -> np.ndarray:
        self._unit = self._width >> _TOTAL_BITS
        return (self._code // self._unit).view(np.int64)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        self._code -= self._unit * start
        self._width = self._unit * size
        lane_ids = (self._width < _WORD).nonzero()[0]
        offsets = self._next[lane_ids]
        self._code[lane_ids], self._next[lane_ids] = (
            self._code[lane_ids] << 32 | self._words[offsets],
            offsets + 1,
        )
        self._width[lane_ids] <<= 32
