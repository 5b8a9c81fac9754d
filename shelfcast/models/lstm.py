"""The recurrent network used by `per_series`: an LSTM layer, a ReLU layer and a linear output."""

import numpy as np

# Network size and training schedule.
LSTM_UNITS = 32
DENSE_UNITS = 16
EPOCHS = 30
BATCH_SIZE = 16

# Adam's learning rate and the decay rates of its first and second moments (beta1 and beta2).
LEARNING_RATE = 0.001
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999

# Each layer is one weight matrix whose last row is the bias. The LSTM matrix concatenates the
# input, forget and output gates and the cell candidate column-wise.
Layers = list[np.ndarray]


def fit_predict(
    inputs: np.ndarray, targets: np.ndarray, test: np.ndarray, epochs: int, seed: int
) -> np.ndarray:
    """Train with Adam on mean squared error and return predictions for the test sequences.

    Values are standardised with the mean and standard deviation of the training targets, because
    training is too short for the network's output to reach the scale of raw daily totals.
    """
    mean, std = targets.mean(), targets.std() or 1.0
    inputs, targets, test = (
        (values - mean) / std for values in (inputs, targets, test)
    )
    rng = np.random.default_rng(seed)
    layers = init_layers(rng)
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    batch_bounds = range(BATCH_SIZE, len(targets), BATCH_SIZE)
    batches = (
        np.split(rng.permutation(len(targets)), batch_bounds) for _ in range(epochs)
    )
    for step, batch in enumerate(
        (batch for epoch in batches for batch in epoch), start=1
    ):
        step_size = (
            LEARNING_RATE * np.sqrt(1 - SQUARE_DECAY**step) / (1 - MEAN_DECAY**step)
        )
        grads = compute_gradients(layers, inputs[batch], targets[batch])
        for layer, grad, m, v in zip(layers, grads, first_moments, second_moments):
            m += (1 - MEAN_DECAY) * (grad - m)
            v += (1 - SQUARE_DECAY) * (grad**2 - v)
            layer -= step_size * m / (np.sqrt(v) + 1e-7)
    return mean + std * forward(layers, test)[0]


def init_layers(rng: np.random.Generator) -> Layers:
    """Initialise Glorot-uniform weights and zero biases, except for a forget gate bias of 1."""
    shapes = (
        (1 + LSTM_UNITS, 4 * LSTM_UNITS),
        (LSTM_UNITS, DENSE_UNITS),
        (DENSE_UNITS, 1),
    )
    layers = []
    for fan_in, fan_out in shapes:
        weights = rng.uniform(-1, 1, (fan_in, fan_out)) * np.sqrt(
            6 / (fan_in + fan_out)
        )
        layers.append(np.vstack([weights, np.zeros(fan_out)]))
    layers[0][-1, LSTM_UNITS : 2 * LSTM_UNITS] = 1.0
    return layers


def forward(
    layers: Layers, inputs: np.ndarray
) -> tuple[np.ndarray, list, np.ndarray, np.ndarray]:
    """Return the predictions, followed by the activations that `compute_gradients` needs."""
    recurrent, dense, output = layers
    ones = np.ones((len(inputs), 1))
    hidden = cell = np.zeros((len(inputs), LSTM_UNITS))
    step_cache = []
    for x_t in inputs.T:
        step_input = np.hstack([x_t[:, None], hidden, ones])
        gates, candidate = np.hsplit(step_input @ recurrent, [3 * LSTM_UNITS])
        gates = (1 + np.tanh(gates / 2)) / 2
        candidate = np.tanh(candidate)
        input_gate, forget_gate, output_gate = np.hsplit(gates, 3)
        prev_cell = cell
        cell = forget_gate * cell + input_gate * candidate
        hidden = output_gate * np.tanh(cell)
        step_cache.append((step_input, gates, candidate, prev_cell, np.tanh(cell)))
    dense_input = np.hstack([hidden, ones])
    dense_output = np.hstack([np.maximum(dense_input @ dense, 0), ones])
    return (dense_output @ output)[:, 0], step_cache, dense_input, dense_output


def compute_gradients(
    layers: Layers, inputs: np.ndarray, targets: np.ndarray
) -> Layers:
    """Compute each layer's gradient of the mean squared error by backpropagation through time."""
    recurrent, dense, output = layers
    predictions, step_cache, dense_input, dense_output = forward(layers, inputs)
    d_output = 2 * (predictions - targets)[:, None] / len(targets)
    d_dense = (d_output @ output[:-1].T) * (dense_output[:, :-1] > 0)
    d_hidden, d_cell = d_dense @ dense[:-1].T, 0.0
    recurrent_grad = np.zeros_like(recurrent)
    for step_input, gates, candidate, prev_cell, tanh_cell in reversed(step_cache):
        input_gate, forget_gate, output_gate = np.hsplit(gates, 3)
        d_cell = d_cell + d_hidden * output_gate * (1 - tanh_cell**2)
        d_gates = np.hstack(
            [d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell]
        )
        d_preact = np.hstack(
            [d_gates * gates * (1 - gates), d_cell * input_gate * (1 - candidate**2)]
        )
        recurrent_grad += step_input.T @ d_preact
        d_hidden = d_preact @ recurrent[1:-1].T
        d_cell = d_cell * forget_gate
    return [recurrent_grad, dense_input.T @ d_dense, dense_output.T @ d_output]
