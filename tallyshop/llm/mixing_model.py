"""A byte-level language model that mixes hashed-context bit predictors, in numpy.

Texts are read as 5-bit symbols: white space, which also closes a text, the commonest
punctuation and a-z have one symbol each; any other byte is an escape and two half-bytes.
Each symbol is coded in five binary decisions. For every decision, each context
(the last four symbols, the last six, and the word so far) gives the log odds seen
after it in the training texts. Six symbols reach back into the word before, whose
ending tells the language. A logistic mixer adds them up under weights
gated by the decision's place in the symbol. The weights start alike for each text
and are refined as it is read, so a text's cost depends on nothing but the text
and the counts.
"""

from __future__ import annotations

import numpy as np

from tallyshop.llm.words import WHITE, Text, Words, running_sums, span_keys

SYMBOLS = 32
SLOT_BITS = (17, 19, 17)  # by context
CONTEXTS = len(SLOT_BITS)
_FIRST_SLOTS = np.cumsum([0, *(1 << bits for bits in SLOT_BITS)])
CELLS = int(_FIRST_SLOTS[-1]) * SYMBOLS

_LEVELS = 5
_ESCAPE = 31
_CODES = np.full(256, _ESCAPE, dtype=np.uint8)
_CODES[WHITE] = 0
for _code, _byte in enumerate(b".,'-abcdefghijklmnopqrstuvwxyz", start=1):
    _CODES[_byte] = _code
_CODE_KEYS = np.random.default_rng(5).integers(1, 2**63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_SCALE = 14.0  # steps of the stored log odds per unit
_PRIOR = 0.4
_START_WEIGHT = 0.35
_FIRST_STRETCH = 128  # symbols read before the weights are first refined; each later stretch is twice as long
_RATE = 0.6

# Loss and slope of the logistic function over the range that a decision's log odds may take.
_FINE = 32
_ODDS = np.arange(-11 * _FINE, 24 * _FINE + 1) / _FINE
_LOSS = np.log1p(np.exp(_ODDS)).astype(np.float32)
_SLOPE = (1 / (1 + np.exp(-_ODDS))).astype(np.float32)


def symbols_of(text: Text) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows' symbols, each row closed by symbol 0; the rows' starts; the place of each byte's first symbol."""
    codes = np.take(_CODES, text.data)
    escaped = codes == _ESCAPE
    row = np.repeat(np.arange(len(text.starts) - 1), np.diff(text.starts))
    before = np.zeros(len(codes) + 1, dtype=np.int64)
    np.cumsum(escaped, out=before[1:])
    at = np.arange(len(codes)) + 2 * before[:-1] + row
    starts = text.starts + 2 * before[text.starts] + np.arange(len(text.starts))
    out = np.zeros(starts[-1], dtype=np.uint8)
    out[at] = codes
    out[at[escaped] + 1] = text.data[escaped] >> 4
    out[at[escaped] + 2] = text.data[escaped] & 15
    return out, starts, at


def slots_of(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The table slot of each context at each symbol, as (context, symbol)."""
    n = len(symbols)
    place = np.arange(n)
    row_start = np.repeat(starts[:-1], np.diff(starts))
    word = np.zeros(n + 1, dtype=np.int64)
    word[1:] = np.where(symbols == 0, place + 1, 0)
    word = np.maximum(np.maximum.accumulate(word)[:n], row_start)
    sums, inverse = running_sums(np.take(_CODE_KEYS, symbols))
    out = np.empty((CONTEXTS, n), dtype=np.int64)
    for k, begin in enumerate((place - 4, place - 6, word)):
        keys = span_keys(sums, inverse, np.maximum(begin, row_start), place)
        out[k] = (keys >> np.uint64(64 - SLOT_BITS[k])).astype(np.int64) + _FIRST_SLOTS[k]
    return out


def count_into(table: np.ndarray, text: Text) -> None:
    """Add the symbols seen in each context to ``table`` (CELLS int32 counts)."""
    symbols, starts, _ = symbols_of(text)
    for slots in slots_of(symbols, starts):
        np.add.at(table, (slots << 5) + symbols, np.int32(1))


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Counts by slot and symbol turned into the log odds of a 1 at every decision, in int8 steps."""
    counts = counts.reshape(-1, SYMBOLS).astype(np.float32)
    out = np.zeros(counts.shape, dtype=np.int8)
    for level in range(_LEVELS):
        halves = counts.reshape(len(counts), 1 << level, 2, -1).sum(axis=3) + _PRIOR
        odds = np.log(halves[:, :, 1] / halves[:, :, 0]) * _SCALE
        out[:, (1 << level) - 1 : (2 << level) - 1] = np.clip(np.rint(odds), -127, 127)
    return out


def symbol_costs(odds: np.ndarray, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """What each symbol costs in nats; ``odds`` is the flat table of ``log_odds``."""
    slots = slots_of(symbols, starts) << 5
    rows = len(starts) - 1
    row = np.repeat(np.arange(rows), np.diff(starts))
    stretch = np.log2((np.arange(len(symbols)) - starts[row]) / _FIRST_STRETCH + 1).astype(np.int8)
    order = np.argsort(stretch, kind="stable")
    symbols, row, slots = symbols[order], row[order], np.take(slots, order, axis=1)
    weights = np.full((_LEVELS, CONTEXTS, rows), _START_WEIGHT / _SCALE, dtype=np.float32)
    costs = np.zeros(len(symbols), dtype=np.float32)
    begin = 0
    for end in np.cumsum(np.bincount(stretch)):
        here = row[begin:end]
        firsts = np.flatnonzero(np.diff(here, prepend=-1))
        who, sizes = here[firsts], np.diff(np.append(firsts, len(here)))
        part = symbols[begin:end].astype(np.int64)
        cost = np.zeros(len(part), dtype=np.float32)
        for level in range(_LEVELS):
            node = (1 << level) - 1 + (part >> (_LEVELS - level))
            side = (1 - 2 * ((part >> (_LEVELS - 1 - level)) & 1)).astype(np.float32)
            seen = [np.take(odds, slots[k, begin:end] + node).astype(np.float32) for k in range(CONTEXTS)]
            total = sum(seen[k] * np.repeat(weights[level, k, who], sizes) for k in range(CONTEXTS))
            at = (total * side * _FINE + (11 * _FINE + 0.5)).astype(np.int32)
            cost += np.take(_LOSS, at, mode="clip")
            slope = np.take(_SLOPE, at, mode="clip") * side
            for k in range(CONTEXTS):
                step = np.add.reduceat(slope * seen[k], firsts) / sizes
                weights[level, k, who] -= _RATE / _SCALE**2 * step
        costs[order[begin:end]] = cost
        begin = end
    return costs


def spelling_costs(odds: np.ndarray, text: Text, words: Words) -> np.ndarray:
    """What it costs in nats to spell each word and the blank behind it."""
    symbols, starts, at = symbols_of(text)
    sums = np.concatenate([[0.0], np.cumsum(symbol_costs(odds, symbols, starts), dtype=np.float64)])
    last = at[words.ends - 1]
    return sums[last + 2 + 2 * (symbols[last] == _ESCAPE)] - sums[at[words.begins]]
