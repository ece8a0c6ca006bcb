"""Build a small synthetic ONNX model for tests.

The graph sums one row of class weights per subword token. The ``onnx`` package is not installed,
so the few protobuf messages are encoded directly, using the field numbers from onnx.proto.
"""

import numpy as np

_FLOAT, _INT64 = 1, 7


def build_bag_of_tokens_graph(weights: np.ndarray, bias: np.ndarray) -> bytes:
    """Return a serialized model: logits = bias + sum(weights[input_ids]) where attention_mask is set."""
    nodes = [
        _encode_node("Gather", ["weights", "input_ids"], "rows"),
        _encode_node("Gather", ["switch", "attention_mask"], "mask"),
        _encode_node("Mul", ["rows", "mask"], "kept"),
        _encode_node("ReduceSum", ["kept", "axis"], "sums"),
        _encode_node("Squeeze", ["sums", "axis"], "flat"),
        _encode_node("Add", ["flat", "bias"], "logits"),
    ]
    initializers = {
        "weights": weights.astype("<f4"),
        "bias": bias.astype("<f4"),
        "switch": np.array([[0], [1]], "<f4"),
        "axis": np.array([1], "<i8"),
    }
    graph = _encode_message(
        *[(1, node) for node in nodes],
        (2, "bag_of_tokens"),
        *[(5, _encode_tensor(name, values)) for name, values in initializers.items()],
        (11, _encode_value_info("input_ids", _INT64, "batch", "tokens")),
        (11, _encode_value_info("attention_mask", _INT64, "batch", "tokens")),
        (12, _encode_value_info("logits", _FLOAT, "batch", "classes")),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_node(op_type: str, inputs: list[str], output: str) -> bytes:
    return _encode_message(*[(1, name) for name in inputs], (2, output), (4, op_type))


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    data_type = _FLOAT if values.dtype.kind == "f" else _INT64
    dims = [(1, size) for size in values.shape]
    return _encode_message(*dims, (2, data_type), (8, name), (9, values.tobytes()))


def _encode_value_info(name: str, elem_type: int, *dim_names: str) -> bytes:
    shape = _encode_message(
        *[(1, _encode_message((2, dim_name))) for dim_name in dim_names]
    )
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, elem_type), (2, shape))))),
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    parts = []
    for field_number, value in fields:
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        else:
            data = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(data)),
                data,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
