"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Arrays have shape (step, direction, unit, window), so every operation is vectorized over a batch
of windows.
"""

from dataclasses import dataclass

import numpy as np

Parameters = dict[str, np.ndarray]

# Bias the untrained network toward predicting non-toxic.
INITIAL_LOGIT = -3


def init_parameters(
    input_size: int, units: int, rng: np.random.Generator
) -> Parameters:
    """Initialize random weights. Each direction's gates are stacked in the order reset, update, candidate."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": init_weights(2, 3 * units, input_size),
        "recurrent": init_weights(2, 3 * units, units) / 2,
        "gate_bias": np.zeros((2, 3 * units, 1), np.float32),
        "attention": init_weights(2 * units),
        "output": init_weights(2 * units),
        "output_bias": np.full(1, INITIAL_LOGIT, np.float32),
    }


class ForwardPass:
    """Compute ``logits`` for a batch of windows and cache the activations needed for backpropagation.

    ``inputs`` has shape (step, feature, window). Both masks have shape (step, window): ``valid_mask`` is false
    on padding, and ``attention_mask`` selects the steps to pool, which must be at least one per window.
    """

    def __init__(
        self,
        parameters: Parameters,
        inputs: np.ndarray,
        valid_mask: np.ndarray,
        attention_mask: np.ndarray,
    ):
        num_steps, _, batch_size = inputs.shape
        units = parameters["recurrent"].shape[-1]
        self._parameters = parameters
        self._inputs = _stack_bidirectional(inputs)
        self._present = _stack_bidirectional(valid_mask[:, None].astype(inputs.dtype))
        self._states = np.zeros((num_steps + 1, 2, units, batch_size), inputs.dtype)
        self._gates = []
        for step in range(num_steps):
            state = self._states[step]
            input_proj = (
                parameters["input"] @ self._inputs[step] + parameters["gate_bias"]
            )
            hidden_proj = parameters["recurrent"] @ state
            gates = sigmoid(input_proj[:, : 2 * units] + hidden_proj[:, : 2 * units])
            reset = gates[:, :units]
            update = gates[:, units:]
            hidden_term = hidden_proj[:, 2 * units :]
            candidate = np.tanh(input_proj[:, 2 * units :] + reset * hidden_term)
            self._states[step + 1] = state + update * self._present[step] * (
                candidate - state
            )
            self._gates.append((reset, update, hidden_term, candidate))

        self._outputs = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        scores = np.where(
            attention_mask, parameters["attention"] @ self._outputs, -np.inf
        )
        exp_scores = np.exp(scores - scores.max(axis=0))
        self._attention = exp_scores / exp_scores.sum(axis=0)
        self._votes = parameters["output"] @ self._outputs
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + parameters["output_bias"]

    def backward(self, d_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Backpropagate through time and return the parameter gradients and input gradients."""
        parameters = self._parameters
        d_step_logits = self._attention * d_logits
        d_scores = d_step_logits * (self._votes - self._pooled)
        d_outputs = parameters["output"][:, None] * d_step_logits[:, None]
        d_outputs += parameters["attention"][:, None] * d_scores[:, None]
        d_forward, d_backward = np.split(d_outputs, 2, axis=1)
        d_states = np.stack([d_forward, d_backward[::-1]], axis=1)

        d_input_proj = []
        d_hidden_proj = []
        d_next_state = 0
        for step in reversed(range(len(self._gates))):
            reset, update, hidden_term, candidate = self._gates[step]
            d_state = d_states[step] + d_next_state
            d_gated = d_state * update * self._present[step]
            d_candidate = d_gated * (1 - candidate**2)
            d_update = d_gated * (candidate - self._states[step]) * (1 - update)
            d_reset = d_candidate * hidden_term * reset * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_reset, d_update, d_candidate], axis=1)
            )
            d_hidden_proj.append(
                np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            )
            d_next_state = (
                d_state - d_gated + parameters["recurrent"].mT @ d_hidden_proj[-1]
            )

        d_input_proj = np.stack(d_input_proj[::-1])
        d_hidden_proj = np.stack(d_hidden_proj[::-1])
        gradients = {
            "input": (d_input_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": (d_hidden_proj @ self._states[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("suw,sw->u", self._outputs, d_scores),
            "output": np.einsum("suw,sw->u", self._outputs, d_step_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = parameters["input"].mT @ d_input_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


@dataclass
class Adam:
    """Adam optimizer that updates ``parameters`` in place; see Kingma and Ba (2015)."""

    parameters: Parameters
    rate: float

    def __post_init__(self):
        self._steps = 0
        self._means = dict.fromkeys(self.parameters, 0.0)
        self._squares = dict.fromkeys(self.parameters, 0.0)

    def step(self, gradients: Parameters) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] = 0.9 * self._means[name] + 0.1 * gradient
            self._squares[name] = 0.999 * self._squares[name] + 0.001 * gradient**2
            m_hat = self._means[name] / (1 - 0.9**self._steps)
            v_hat = self._squares[name] / (1 - 0.999**self._steps)
            self.parameters[name] -= self.rate * m_hat / (np.sqrt(v_hat) + 1e-8)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.stack([sequence, sequence[::-1]], axis=1))
