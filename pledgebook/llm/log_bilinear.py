"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the context tokens are projected by per-position matrices and summed into a
predicted vector. A token's probability is proportional to its unigram probability times the
exponential of its dot product with that prediction. The softmax is factored by class: the
vocabulary is split into about sqrt(V) classes, and the model predicts first the class, then the
token within it. Exact normalisation thus takes two small matrix products instead of one over the
whole vocabulary. Training needs no normalisation: at both levels it only learns to distinguish the
target from a few noise samples drawn from the unigram distribution.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from pledgebook.llm.learning import sigmoid, scatter_add_rows
from pledgebook.llm.texts import offsets

# Terminates every text, and also pads the context before the start of a text.
END_TOKEN_ID = 0

_NOISE_SAMPLES = 8
# Number of same-class tokens that share noise samples, so scoring the noise is a matrix product.
_CLASS_BATCH_SIZE = 32
_TOKENS_AT_ONCE = 1 << 18
_SOFTMAX_ROWS = 1_024
_MAX_LOGIT = 40
_LEARNING_RATE = 0.25
_POSITION_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class LogBilinear:
    """Parameters and optimiser state of a class-factored log-bilinear model.

    ``shares`` holds the unigram probabilities by class and member, and ``squares`` the Adagrad
    accumulators. The rows of ``weights`` are, in order: token input embeddings, token output
    embeddings, class output embeddings, and the matrices of the ``context`` positions.
    """

    shares: np.ndarray
    context: int
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, context: int, dimensions: int
    ) -> LogBilinear:
        """Initialise a model close to the unigram distribution of the token ``counts``."""
        class_size = math.isqrt(len(counts) - 1) + 1
        priors = np.pad(
            (counts + 1) / (counts + 1).sum(), (0, -len(counts) % class_size)
        )
        priors = priors.reshape(-1, class_size)
        num_embeddings = 2 * priors.size + len(priors)
        embeddings = np.random.default_rng(0).normal(
            0, 0.05, (num_embeddings, dimensions)
        )
        position_weights = np.tile(np.eye(dimensions), (context, 1)) / context
        weights = np.vstack([embeddings, position_weights], dtype=np.float32)
        return cls(priors, context, weights, np.ones(len(weights), np.float32))

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's natural log-probability, given the preceding tokens in its text."""
        class_priors = self.shares.sum(axis=1)
        vocab_size = self.shares.size
        class_size = self.shares.shape[1]
        class_vectors = self.weights[2 * vocab_size : 2 * vocab_size + len(self.shares)]
        member_vectors = self.weights[vocab_size : 2 * vocab_size].reshape(
            *self.shares.shape, -1
        )
        result = np.empty(len(tokens))
        for offset in range(0, len(tokens), _TOKENS_AT_ONCE):
            classes, member_ids = np.divmod(
                tokens[offset : offset + _TOKENS_AT_ONCE], class_size
            )
            order = np.argsort(classes.astype(np.uint16), kind="stable")
            predicted = self._predict(
                self._histories(tokens, offset).take(order, axis=0)
            )[1]
            log_probs = _log_softmax(
                predicted, class_vectors, class_priors, classes[order]
            )
            for i, (start, end) in enumerate(pairwise(offsets(np.bincount(classes)))):
                softmax_args = (
                    member_vectors[i],
                    self.shares[i],
                    member_ids[order[start:end]],
                )
                log_probs[start:end] += _log_softmax(
                    predicted[start:end], *softmax_args
                )
            result[offset + order] = log_probs
        return result

    def train(
        self, tokens: np.ndarray, batch_size: int, rng: np.random.Generator
    ) -> None:
        """Train for one epoch over ``tokens``, updating the model in place."""
        learning_rates = np.full(len(self.weights), _LEARNING_RATE, np.float32)
        learning_rates[-len(self._positions()) :] = _POSITION_LEARNING_RATE
        for offset in range(0, len(tokens), _TOKENS_AT_ONCE):
            targets = tokens[offset : offset + _TOKENS_AT_ONCE]
            histories = self._histories(tokens, offset)
            class_batches = _batch_by_class(targets // self.shares.shape[1], rng)
            for batch in np.array_split(
                class_batches, -(-class_batches.size // batch_size)
            ):
                noise = self._noise(targets[batch[:, 0]] // self.shares.shape[1], rng)
                examples = (histories.take(batch, axis=0), targets[batch], batch >= 0)
                gradient = self.gradient(*examples, noise)
                self.squares[:] += (
                    np.einsum("rd,rd->r", gradient, gradient) / gradient.shape[1]
                )
                gradient *= (learning_rates / np.sqrt(self.squares))[:, None]
                self.weights[:] -= gradient

    def gradient(
        self,
        histories: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
        noise: tuple[np.ndarray, np.ndarray],
    ) -> np.ndarray:
        """Compute the NCE loss gradient for batched ``targets`` against noise tokens and classes."""
        vocab_size = self.shares.size
        log_k = math.log(noise[0].shape[1])
        inputs, predicted = self._predict(histories)
        predicted_grad = np.zeros_like(predicted)
        rows, row_grads = [], []
        levels = (
            (vocab_size, targets),
            (2 * vocab_size, targets // self.shares.shape[1]),
        )
        for (offset, target_ids), noise_ids in zip(levels, noise):
            pos, neg = (
                self.weights.take(offset + x, axis=0) for x in (target_ids, noise_ids)
            )
            logits = np.einsum("btd,btd->bt", predicted, pos)
            pos_error = ((sigmoid(logits - log_k) - 1) * mask)[..., None]
            neg_error = (
                sigmoid(predicted @ neg.swapaxes(1, 2) - log_k) * mask[..., None]
            )
            predicted_grad += pos_error * pos + neg_error @ neg
            rows += [offset + target_ids, offset + noise_ids]
            row_grads += [pos_error * predicted, neg_error.swapaxes(1, 2) @ predicted]
        predicted_grad = predicted_grad.reshape(-1, self.weights.shape[1])
        rows.append(histories)
        row_grads.append(predicted_grad @ self._positions().T)
        row_grads = np.concatenate(row_grads, axis=None).reshape(
            -1, self.weights.shape[1]
        )
        gradient = scatter_add_rows(
            row_grads, np.concatenate(rows, axis=None), len(self.weights)
        )
        gradient[-len(self._positions()) :] = inputs.T @ predicted_grad
        return gradient

    def _positions(self) -> np.ndarray:
        return self.weights[-self.context * self.weights.shape[1] :]

    def _predict(self, histories: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings and the predicted vectors."""
        inputs = self.weights.take(histories, axis=0).reshape(
            -1, len(self._positions())
        )
        predicted = inputs @ self._positions()
        # Adding a constant makes the first component of every output embedding act as its bias.
        predicted[:, 0] += 1
        return inputs, predicted.reshape(*histories.shape[:-1], -1)

    def _histories(self, tokens: np.ndarray, offset: int) -> np.ndarray:
        """Return the context of each token in a chunk, most recent first, within its own text."""
        chunk = tokens[max(offset - self.context, 0) : offset + _TOKENS_AT_ONCE]
        chunk = np.pad(
            chunk, (max(self.context - offset, 0), 0), constant_values=END_TOKEN_ID
        )
        columns = [chunk[self.context - 1 : -1]]
        for lag in range(2, self.context + 1):
            columns.append(
                np.where(
                    columns[-1] == END_TOKEN_ID,
                    END_TOKEN_ID,
                    chunk[self.context - lag : -lag],
                )
            )
        return np.stack(columns, axis=1)

    def _noise(
        self, classes: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, ...]:
        """Sample noise for each class batch: tokens from its class, and classes from all classes."""
        cum_probs = np.cumsum(self.shares, axis=1)
        draws = (
            rng.random((len(classes), _NOISE_SAMPLES, 1))
            * cum_probs[classes, -1, None, None]
        )
        member_ids = (cum_probs[classes, None] > draws).argmax(axis=2)
        noise_classes = rng.choice(len(cum_probs), member_ids.shape, p=cum_probs[:, -1])
        return classes[:, None] * cum_probs.shape[1] + member_ids, noise_classes


def _batch_by_class(classes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Shuffle all indexes into single-class batches, padding each class's last batch with -1."""
    order = rng.permutation(len(classes))
    order = order[np.argsort(classes[order].astype(np.uint16), kind="stable")]
    sizes = np.bincount(classes)
    padded = np.insert(
        order, np.repeat(np.cumsum(sizes), -sizes % _CLASS_BATCH_SIZE), -1
    )
    return rng.permutation(padded.reshape(-1, _CLASS_BATCH_SIZE))


def _log_softmax(
    predicted: np.ndarray,
    embeddings: np.ndarray,
    priors: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the log-probability of each target, normalised over all ``embeddings``."""
    log_probs = np.log(priors[targets])
    embeddings_t = np.ascontiguousarray(embeddings.T)
    priors = priors.astype(embeddings.dtype)
    for start in range(0, len(predicted), _SOFTMAX_ROWS):
        rows = slice(start, start + _SOFTMAX_ROWS)
        logits = predicted[rows] @ embeddings_t
        np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)
        log_probs[rows] += logits[np.arange(len(logits)), targets[rows]]
        log_probs[rows] -= np.log(np.exp(logits, out=logits) @ priors)
    return log_probs
