"""Minimal ONNX detection models with fixed boxes and scores that depend on the input pixels."""

import numpy as np

INPUT_SIZE = 32
CLASSES = ["person", "bottle"]
# Centre x, centre y, width, height and per-class scores. The first two boxes overlap heavily.
CANDIDATE_BOXES = [
    (8, 12, 16, 8, 0.9, 0.0),
    (9, 12, 16, 8, 0.8, 0.0),
    (8, 12, 16, 8, 0.0, 0.7),
    (30, 22, 8, 8, 0.5, 0.0),
    (16, 16, 4, 4, 0.1, 0.2),
]
# Corner coordinates, confidence and class index.
POST_NMS_BOXES = [(1, 2, 3, 4, 0.75, 1), (0, 0, 8, 8, 0.25, 0), (4, 4, 6, 6, 0.125, 0)]


def _encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(number):
        high_bits, low_bits = divmod(number, 128)
        return (
            bytes([low_bits + 128]) + encode_varint(high_bits)
            if high_bits
            else bytes([low_bits])
        )

    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def _build_onnx_model(boxes: np.ndarray, height: int | str, width: int | str) -> bytes:
    """Build a serialized ONNX model that outputs `boxes` scaled by the maximum input value."""

    def encode_value_info(name, shape):
        tensor_shape = _encode_protobuf(
            *(
                (1, _encode_protobuf((1 + isinstance(size, str), size)))
                for size in shape
            )
        )
        return _encode_protobuf(
            (1, name),
            (2, _encode_protobuf((1, _encode_protobuf((1, 1), (2, tensor_shape))))),
        )

    dims = [(1, size) for size in boxes.shape]
    initializer = _encode_protobuf(
        *dims, (2, 1), (8, "all"), (9, boxes.astype(np.float32).tobytes())
    )
    graph = _encode_protobuf(
        (1, _encode_protobuf((1, "images"), (2, "peak"), (4, "ReduceMax"))),
        (1, _encode_protobuf((1, "peak"), (2, "factor"), (4, "Flatten"))),
        (1, _encode_protobuf((1, "all"), (1, "factor"), (2, "boxes"), (4, "Mul"))),
        (2, "test"),
        (5, initializer),
        (11, encode_value_info("images", (1, 3, height, width))),
        (12, encode_value_info("boxes", boxes.shape)),
    )
    return _encode_protobuf((1, 8), (7, graph), (8, _encode_protobuf((2, 13))))


def build_single_shot_model() -> bytes:
    return _build_onnx_model(np.array(CANDIDATE_BOXES).T[None], INPUT_SIZE, INPUT_SIZE)


def build_post_nms_model() -> bytes:
    return _build_onnx_model(np.array(POST_NMS_BOXES), "height", "width")
