"""Build small ONNX models by encoding the protobuf wire format directly."""

import numpy as np


def build_onnx_model(input_shape, layers):
    """Serialize a sequential model from (operator, constant inputs, int-list attributes) layers."""
    nodes, initializers = b"", b""
    for k, (operator, arrays, attributes) in enumerate(layers):
        names = [f"weights_{k}_{n}" for n in range(len(arrays))]
        initializers += b"".join(
            _encode_field(5, _encode_tensor(*pair)) for pair in zip(names, arrays)
        )
        node = _fields(1, [f"value_{k}", *names]) + _encode_field(2, f"value_{k + 1}")
        encoded_attrs = [
            _encode_field(1, n) + _fields(8, v) + _encode_field(20, 7)
            for n, v in attributes.items()
        ]
        nodes += _encode_field(
            1, node + _encode_field(4, operator) + _fields(5, encoded_attrs)
        )
    dims = [_encode_field(1 if isinstance(dim, int) else 2, dim) for dim in input_shape]
    graph_input = _value("value_0", _encode_field(2, _fields(1, dims)))
    graph = (
        nodes + _encode_field(2, "test") + initializers + _encode_field(11, graph_input)
    )
    graph += _encode_field(12, _value(f"value_{len(layers)}", b""))
    return (
        _encode_field(1, 8)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, 13))
    )


def _encode_tensor(name, array):
    data = np.asarray(array, "<f4").tobytes()
    return (
        _fields(1, np.shape(array))
        + _encode_field(2, 1)
        + _encode_field(8, name)
        + _encode_field(9, data)
    )


def _value(name, shape):
    return _encode_field(1, name) + _encode_field(
        2, _encode_field(1, _encode_field(1, 1) + shape)
    )


def _fields(field_number, values):
    return b"".join(_encode_field(field_number, value) for value in values)


def _encode_field(field_number, value):
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    data = value.encode() if isinstance(value, str) else value
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
