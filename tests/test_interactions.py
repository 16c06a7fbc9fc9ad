import tracemalloc

import numpy as np
import pytest

from clickloom.fields import FeatureSpec
from clickloom.models.neural.architectures import XDeepFM
from clickloom.models.neural.interactions import compressed_products
from clickloom.models.neural.layers import Layers
from clickloom.models.neural.network import Network
from clickloom.models.neural.tensor import Tensor


@pytest.mark.parametrize(
    ("count", "symmetric"), [(4, True), (4, False), (1, False), (0, False)]
)
def test_compressed_products_match_einsum_reference(count, symmetric):
    rng = np.random.default_rng(0)
    values = [
        rng.normal(size=shape) for shape in ((4, 600), (count, 600), (4, count, 3))
    ]
    fields, maps, kernel = (Tensor(value, tracked=True) for value in values)
    maps = fields if symmetric else maps
    output_grad = rng.normal(size=(3, 600)) * [[1], [0], [1]]
    actual = compressed_products(fields, maps, kernel)
    (actual * output_grad).reshape(-1).sum(0).backward()
    fields_grad = np.einsum("hc,mhn,nc->mc", maps.value, kernel.value, output_grad)
    maps_grad = np.einsum("mc,mhn,nc->hc", fields.value, kernel.value, output_grad)
    assert actual.value == pytest.approx(
        np.einsum("mc,hc,mhn->nc", fields.value, maps.value, kernel.value)
    )
    assert kernel.gradient == pytest.approx(
        np.einsum("mc,hc,nc->mhn", fields.value, maps.value, output_grad)
    )
    assert fields.gradient == pytest.approx(
        fields_grad + maps_grad if symmetric else fields_grad
    )
    assert maps.gradient == pytest.approx(
        fields_grad + maps_grad if symmetric else maps_grad
    )


def test_training_step_does_not_materialize_all_pairwise_products():
    network = Network(XDeepFM(), FeatureSpec.of([f"c{n}" for n in range(40)]))
    rng = np.random.default_rng(0)
    layers = Layers(network.unflatten(network.start_layers(0, 0.5)), rng)
    vectors = rng.normal(size=(1024, 40, network.width)).astype(np.float32)
    tracemalloc.start()
    try:
        network.gradients(
            vectors,
            np.ones((1024, 40), bool),
            np.empty((1024, 0)),
            np.ones(1024),
            layers,
        )
        assert (
            tracemalloc.get_traced_memory()[1] < 1024 * 8 * 40 * 64 * vectors.itemsize
        )
    finally:
        tracemalloc.stop()
