"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Windows (the batch dimension) are the last axis of every state, so each gate is a contiguous block.
The two directions are the first axis, so a single matrix multiplication advances both.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


def init_weights(inputs: int, hidden_size: int, rng: np.random.Generator) -> Weights:
    weights = {
        "input": rng.normal(0, inputs**-0.5, (2, 3 * hidden_size, inputs)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        # Two linear heads per direction: the attention score and the value to be pooled.
        "heads": rng.normal(0, hidden_size**-0.5, (2, 2, hidden_size)),
        "bias": np.full(1, -2.0),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """Forward pass over `inputs` (step, window, feature), attending only where `mask` is true."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        learning: bool = False,
    ):
        steps, n_windows, _ = inputs.shape
        hidden_size = weights["recurrent"].shape[2]
        self._weights, self._trace = weights, []
        state = np.zeros((2, hidden_size, n_windows), inputs.dtype)
        outputs = np.empty((steps, 2, 2, n_windows), inputs.dtype)
        for step in range(steps):
            x = inputs[[step, -1 - step]]
            x_proj = weights["input"] @ x.mT
            x_proj += weights["gate_bias"]
            h_proj = weights["recurrent"] @ state
            gates = sigmoid(x_proj[:, hidden_size:] + h_proj[:, hidden_size:])
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            candidate = np.tanh(
                x_proj[:, :hidden_size] + reset * h_proj[:, :hidden_size]
            )
            prev_state = state
            state = state + update * (candidate - state)
            outputs[step] = weights["heads"] @ state
            if learning:
                self._trace.append(
                    (x, prev_state, state, gates, candidate, h_proj[:, :hidden_size])
                )

        scores, self._votes = np.moveaxis(outputs[:, 0] + outputs[::-1, 1], 1, 0)
        scores = np.where(mask, scores, -np.inf)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Return the weight and input gradients, computed by backpropagation through time."""
        weights = self._weights
        hidden_size = weights["recurrent"].shape[2]
        grads = {name: np.zeros_like(values) for name, values in weights.items()}
        grads["bias"] += d_logits.sum()
        d_values = self._attention * d_logits
        d_heads = np.stack([d_values * (self._votes - self._pooled), d_values], axis=1)
        d_outputs = np.stack([d_heads, d_heads[::-1]], axis=1)

        d_state, d_inputs = 0, []
        for activations, d_output in zip(self._trace[::-1], d_outputs[::-1]):
            x, prev_state, state, gates, candidate, h_proj = activations
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            d_state = d_state + weights["heads"].mT @ d_output
            d_candidate = d_state * update * (1 - candidate**2)
            d_gates = np.concatenate(
                [d_candidate * h_proj, d_state * (candidate - prev_state)], axis=1
            )
            d_gates *= gates * (1 - gates)
            d_x_proj = np.concatenate([d_candidate, d_gates], axis=1)
            d_h_proj = np.concatenate([d_candidate * reset, d_gates], axis=1)
            grads["heads"] += d_output @ state.mT
            grads["input"] += d_x_proj @ x
            grads["gate_bias"] += d_x_proj.sum(axis=2, keepdims=True)
            grads["recurrent"] += d_h_proj @ prev_state.mT
            d_inputs.append(d_x_proj.mT @ weights["input"])
            d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_h_proj
        d_inputs = np.stack(d_inputs)
        return grads, d_inputs[::-1, 0] + d_inputs[:, 1]


class Adam:
    """Adam optimizer with in-place updates and linear learning rate decay over `steps` steps."""

    def __init__(self, weights: Weights, lr: float, steps: int):
        self._weights = weights
        self._rates = np.linspace(lr, 0, steps + 2)
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def step(self, grads: Weights) -> None:
        self._steps += 1
        lr = (
            self._rates[self._steps]
            * (1 - 0.99**self._steps) ** 0.5
            / (1 - 0.9**self._steps)
        )
        for name, grad in grads.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            self._weights[name] -= lr * first_moment / (np.sqrt(second_moment) + 1e-4)
