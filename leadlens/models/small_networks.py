"""Two small networks: a ten-class grayscale tile classifier and a model with main and auxiliary heads."""

from __future__ import annotations

from collections.abc import Sequence

from leadlens.models.layers import (
    BatchNorm,
    Beside,
    Chain,
    Dense,
    Input,
    Last,
    relu_stack,
)
from leadlens.models.network import Network
from leadlens.models.objectives import ClassLoss, DualSquaredLoss
from leadlens.models.schedule import Schedule
from leadlens.operators.pictures import BRIGHTEST

TILE_SIDE = 28
TILE_CLASSES = 10

TILE_SCHEDULE = Schedule(rate=0.05, batch_size=32, epochs=5, adam=False)
DUAL_HEAD_SCHEDULE = Schedule(rate=1e-3, batch_size=32, epochs=20)


def build_tile_classifier(
    batch_norm: bool, hidden: Sequence[int] = (300, 100)
) -> Network:
    """Build an MLP over the bytes in ``pixels``. ``batch_norm`` normalizes the input and every hidden layer."""
    layers = [Input("pixels", TILE_SIDE * TILE_SIDE, scale=1 / BRIGHTEST)]
    if batch_norm:
        layers.append(BatchNorm("input"))
    layers += [
        relu_stack("hidden", hidden, BatchNorm if batch_norm else None),
        Dense("classes", TILE_CLASSES),
    ]
    return Network(Chain(*layers), ClassLoss(), ("pixels",), "label")


def build_dual_head_network(
    wide_dim: int, deep_dim: int, hidden: Sequence[int] = (30, 3), leak: float = 0.0
) -> Network:
    """Build a wide-and-deep network. Both heads read the ``deep`` branch, and the main head also reads ``wide``."""
    deep = Chain(Input("deep", deep_dim), relu_stack("hidden", hidden, leak=leak))
    heads = Beside(Dense("main", 1), Chain(Last(hidden[-1]), Dense("auxiliary", 1)))
    body = Chain(Beside(Input("wide", wide_dim), deep), heads)
    return Network(body, DualSquaredLoss(), ("wide", "deep"), "label")
