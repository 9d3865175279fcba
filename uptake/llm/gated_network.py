"""A gated recurrent language model over a closed list of symbols, in numpy.

The softmax is factored: a symbol's class first, then the symbol within its class, so a token costs
two small softmaxes instead of one over all symbols. Training backpropagates through windows of
``WINDOW`` tokens; the state is carried from window to window, in training and in scoring, so a
document's likelihood depends on all of its text.
"""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN = 24
CLASSES = 32
CLASS_SIZE = 32
SYMBOLS = CLASSES * CLASS_SIZE
LANES = 256
#: Training takes longer documents in parts of so many tokens, so that all lanes stay busy.
PART = 512
WINDOW = 16

Parameters = dict[str, np.ndarray]


def initial(log_frequency: np.ndarray, seed: int = 6) -> Parameters:
    """Small random weights, and biases that give each symbol its log frequency."""
    random = np.random.default_rng(seed)

    def small(*shape: int) -> np.ndarray:
        return random.normal(0, 0.1, shape).astype(np.float32)

    by_class = log_frequency.reshape(CLASSES, CLASS_SIZE)
    of_class = np.logaddexp.reduce(by_class, axis=1)
    return {
        "input": small(SYMBOLS, 3 * HIDDEN),
        "state": small(HIDDEN, 3 * HIDDEN),
        "class": small(HIDDEN, CLASSES),
        "class_bias": of_class.astype(np.float32),
        "symbol": small(CLASSES, HIDDEN, CLASS_SIZE),
        "symbol_bias": by_class.astype(np.float32),
    }


class Lanes:
    """Documents laid end to end in parallel lanes of about equal length, longest lane first.

    ``symbols`` has a row per step and a column per lane; ``document`` says whose symbol it is, and
    ``fresh`` where a document begins. At step t the first ``active[t]`` lanes have symbols.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        begins = np.cumsum(lengths) - lengths
        loads = [(0, lane) for lane in range(min(LANES, max(1, len(lengths))))]
        members: list[list[int]] = [[] for _ in loads]
        for document in np.argsort(-lengths, kind="stable").tolist():
            load, lane = heapq.heappop(loads)
            members[lane].append(document)
            heapq.heappush(loads, (load + int(lengths[document]), lane))
        order = sorted(loads, reverse=True)
        steps = order[0][0]
        self.symbols = np.zeros((steps, len(order)), dtype=np.int32)
        self.document = np.zeros((steps, len(order)), dtype=np.int32)
        self.place = np.zeros((steps, len(order)), dtype=np.int64)
        self.fresh = np.zeros((steps, len(order)), dtype=bool)
        for column, (load, lane) in enumerate(order):
            mine = np.array(members[lane], dtype=np.int64)
            self.document[:load, column] = np.repeat(mine, lengths[mine])
            ends = np.cumsum(lengths[mine])
            within = np.arange(load) - np.repeat(ends - lengths[mine], lengths[mine])
            self.place[:load, column] = np.repeat(begins[mine], lengths[mine]) + within
            self.symbols[:load, column] = symbols[self.place[:load, column]]
            self.fresh[(ends - lengths[mine])[lengths[mine] > 0], column] = True
        # A document's first symbol follows the end symbol, 0, as any later one follows the last.
        self.before = np.zeros_like(self.symbols)
        self.before[1:] = self.symbols[:-1]
        self.before[self.fresh] = 0
        all_loads = np.array([load for load, _ in order])
        self.active = np.searchsorted(-all_loads, -np.arange(steps), side="left")


def _gate(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _forward(p: Parameters, lanes: Lanes, begin: int, end: int, state: np.ndarray, trace: list | None) -> np.ndarray:
    """States after the symbols before each of the steps; ``state`` is updated in place."""
    states = []
    for t in range(begin, end):
        n = lanes.active[t]
        old = state[:n] * ~lanes.fresh[t, :n, None]
        own = p["input"][lanes.before[t, :n]]
        back = old @ p["state"]
        gates = _gate(own[:, : 2 * HIDDEN] + back[:, : 2 * HIDDEN])
        reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(own[:, 2 * HIDDEN :] + reset * back[:, 2 * HIDDEN :])
        state[:n] = new + keep * (old - new)
        states.append(state[:n].copy())
        if trace is not None:
            trace.append((old, back[:, 2 * HIDDEN :], reset, keep, new))
    return np.concatenate(states)


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _predict(p: Parameters, states: np.ndarray, symbols: np.ndarray, gradients: Parameters | None):
    """Probability of each symbol; with ``gradients``, also adds to them and returns that of the states."""
    chosen, within = np.divmod(symbols, CLASS_SIZE)
    rows = np.arange(len(symbols))
    classes = _softmax(states @ p["class"] + p["class_bias"])
    likely = classes[rows, chosen]
    back = None
    if gradients is not None:
        classes[rows, chosen] -= 1
        gradients["class"] += states.T @ classes
        gradients["class_bias"] += classes.sum(axis=0)
        back = classes @ p["class"].T
    chosen = chosen.astype(np.int16)
    order = np.argsort(chosen, kind="stable")
    bounds = np.searchsorted(chosen[order], np.arange(CLASSES + 1))
    for c in range(CLASSES):
        mine = order[bounds[c] : bounds[c + 1]]
        if not len(mine):
            continue
        part = states[mine]
        inner = _softmax(part @ p["symbol"][c] + p["symbol_bias"][c])
        at = (np.arange(len(mine)), within[mine])
        likely[mine] *= inner[at]
        if gradients is not None:
            inner[at] -= 1
            gradients["symbol"][c] += part.T @ inner
            gradients["symbol_bias"][c] += inner.sum(axis=0)
            back[mine] += inner @ p["symbol"][c].T
    return likely, back


def _backward(p: Parameters, lanes: Lanes, begin: int, end: int, trace: list, back: np.ndarray, g: Parameters) -> None:
    at = len(back)
    later = np.zeros((lanes.symbols.shape[1], HIDDEN), dtype=np.float32)
    inputs, errors = [], []
    for t in range(end - 1, begin - 1, -1):
        n = lanes.active[t]
        old, inner, reset, keep, new = trace[t - begin]
        d = back[at - n : at] + later[:n]
        at -= n
        d_new = d * (1 - keep) * (1 - new * new)
        d_reset = d_new * inner * reset * (1 - reset)
        d_keep = d * (old - new) * keep * (1 - keep)
        d_back = np.concatenate([d_reset, d_keep, d_new * reset], axis=1)
        g["state"] += old.T @ d_back
        later[:n] = (d * keep + d_back @ p["state"].T) * ~lanes.fresh[t, :n, None]
        inputs.append(lanes.before[t, :n])
        errors.append(np.concatenate([d_reset, d_keep, d_new], axis=1))
    symbols, error = np.concatenate(inputs), np.concatenate(errors)
    order = np.argsort(symbols.astype(np.int16), kind="stable")
    found, firsts = np.unique(symbols[order], return_index=True)
    g["input"][found] += np.add.reduceat(error[order], firsts, axis=0)


class Trainer:
    """Adam steps on windows of documents, from given parameters."""

    def __init__(self, parameters: Parameters, rate: float):
        self.p = {name: value.copy() for name, value in parameters.items()}
        self.rate = rate
        self.mean = {name: np.zeros_like(value) for name, value in self.p.items()}
        self.square = {name: np.zeros_like(value) for name, value in self.p.items()}
        self.steps = 0

    def learn(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """One pass over documents laid end to end."""
        parts = -(-lengths // PART)
        cut = np.full(int(parts.sum()), PART)
        cut[np.cumsum(parts) - 1] = lengths - (parts - 1) * PART
        lanes = Lanes(symbols, cut)
        state = np.zeros((lanes.symbols.shape[1], HIDDEN), dtype=np.float32)
        for begin in range(0, len(lanes.symbols), WINDOW):
            end = min(begin + WINDOW, len(lanes.symbols))
            trace: list = []
            states = _forward(self.p, lanes, begin, end, state, trace)
            targets = np.concatenate([lanes.symbols[t, : lanes.active[t]] for t in range(begin, end)])
            gradients = {name: np.zeros_like(value) for name, value in self.p.items()}
            _, back = _predict(self.p, states, targets, gradients)
            _backward(self.p, lanes, begin, end, trace, back, gradients)
            self._step(gradients, len(targets))

    def _step(self, gradients: Parameters, tokens: int) -> None:
        self.steps += 1
        # The last windows, where only some lanes have tokens left, move the parameters less.
        rate = self.rate * min(1.0, tokens / (LANES * WINDOW)) * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, g in gradients.items():
            g /= tokens
            mean, square = self.mean[name], self.square[name]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            self.p[name] -= rate * mean / (np.sqrt(square) + 1e-6)


def log10_likelihood(p: Parameters, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each document's log10 probability: the sum over all of its symbols."""
    lanes = Lanes(symbols, lengths)
    state = np.zeros((lanes.symbols.shape[1], HIDDEN), dtype=np.float32)
    total = np.zeros(len(lengths))
    for begin in range(0, len(lanes.symbols), 4 * WINDOW):
        end = min(begin + 4 * WINDOW, len(lanes.symbols))
        states = _forward(p, lanes, begin, end, state, None)
        steps = [(t, lanes.active[t]) for t in range(begin, end)]
        targets = np.concatenate([lanes.symbols[t, :n] for t, n in steps])
        likely, _ = _predict(p, states, targets, None)
        documents = np.concatenate([lanes.document[t, :n] for t, n in steps])
        logs = np.log10(np.maximum(likely, 1e-30).astype(np.float64))
        total += np.bincount(documents, weights=logs, minlength=len(total))
    return total
