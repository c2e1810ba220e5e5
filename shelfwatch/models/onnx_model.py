"""ONNX model adapter for :func:`shelfwatch.models.detection.detect_objects`."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from shelfwatch.functions.detections import DEFAULT_THRESHOLD
from shelfwatch.models.detection import Detection, Detector, detect_objects
from shelfwatch.sources.photos import Photos

# The letterbox padding value that these networks are trained with.
_PADDING_GREY = 114
# Input side length for networks with a dynamic input shape.
_DEFAULT_INPUT_SIZE = 640

MAX_MODEL_BYTES = 512 << 20


class OnnxModel:
    """An object detection network that takes 1 x 3 x height x width RGB values in [0, 1].

    Two kinds are supported, distinguished by output shape. An end-to-end network takes an image at
    its original size and returns boxes x 6: the corners, confidence and class of each final box. A
    raw single-shot network takes a square image and returns 1 x (4 + classes) x boxes: each
    candidate's centre, width and height in input pixels, then a score per class. This class applies
    non-maximum suppression to those candidates.

    ``network`` is the model file's bytes or its path on the executor. Executors must have
    ``onnxruntime`` installed.
    """

    def __init__(
        self,
        network: str | bytes,
        class_names: Sequence[str],
        min_confidence: float = DEFAULT_THRESHOLD,
        max_overlap: float = 0.7,
    ):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(network, options)
        self.class_names = class_names
        input_size = self.session.get_inputs()[0].shape[-1]
        self.side = input_size if isinstance(input_size, int) else _DEFAULT_INPUT_SIZE
        self.min_confidence = min_confidence
        self.max_overlap = max_overlap

    def __call__(self, pixels: np.ndarray) -> list[Detection]:
        if len(self.session.get_outputs()[0].shape) == 3:
            return self._select_candidates(pixels)
        return [
            Detection(int(class_id), self.class_names[int(class_id)], confidence, box)
            for *box, confidence, class_id in self._run(pixels).tolist()
            if confidence >= self.min_confidence
        ]

    def _run(self, pixels: np.ndarray) -> np.ndarray:
        input_tensor = pixels.transpose(2, 0, 1)[None].astype(np.float32) / 255
        return self.session.run(
            None, {self.session.get_inputs()[0].name: input_tensor}
        )[0]

    def _select_candidates(self, pixels: np.ndarray) -> list[Detection]:
        height, width = pixels.shape[:2]
        scale = self.side / max(height, width)
        resized = _resize(
            pixels, max(1, round(height * scale)), max(1, round(width * scale))
        )
        top, left = ((self.side - length) // 2 for length in resized.shape[:2])
        padded = np.full((self.side, self.side, 3), _PADDING_GREY, np.float32)
        padded[top : top + resized.shape[0], left : left + resized.shape[1]] = resized

        candidates = self._run(padded)[0].T
        candidates = candidates[candidates[:, 4:].max(axis=1) >= self.min_confidence]
        class_ids = candidates[:, 4:].argmax(axis=1)
        scores = candidates[:, 4:].max(axis=1)
        centres = candidates[:, :2] - (left, top)
        half_sizes = candidates[:, 2:4] / 2
        boxes = np.hstack([centres - half_sizes, centres + half_sizes]) / scale
        boxes = boxes.clip(0, (width, height, width, height))
        return [
            Detection(
                class_ids[index],
                self.class_names[class_ids[index]],
                scores[index],
                boxes[index],
            )
            for index in _non_max_suppression(
                boxes, class_ids, scores, self.max_overlap
            )
        ]


def onnx_detector(
    network: bytes, class_names: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> Detector:
    """Build a detector for the image job that broadcasts the ONNX model to the executors."""
    if len(network) > MAX_MODEL_BYTES:
        raise ValueError(
            "install so large a network on the executors, and give OnnxModel its path"
        )

    def detect(photos: Photos) -> DataFrame:
        broadcast_network = photos.files.sparkSession.sparkContext.broadcast(network)
        return detect_objects(
            photos,
            lambda: OnnxModel(broadcast_network.value, class_names, threshold),
            threshold,
        )

    return detect


def _resize(pixels: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize an image with bilinear interpolation, one axis at a time."""
    values = pixels.astype(np.float32)
    for length in (height, width):
        max_index = len(values) - 1
        source_coords = ((np.arange(length) + 0.5) * len(values) / length - 0.5).clip(
            0, max_index
        )
        lower = source_coords.astype(int)
        weight = (source_coords - lower).astype(np.float32)[:, None, None]
        values = (
            values[lower] * (1 - weight)
            + values[np.minimum(lower + 1, max_index)] * weight
        )
        values = values.swapaxes(0, 1)
    return values


def _non_max_suppression(
    boxes: np.ndarray, class_ids: np.ndarray, scores: np.ndarray, iou_threshold: float
) -> list[int]:
    """Return the indices of the boxes kept by greedy per-class non-maximum suppression."""
    areas = (boxes[:, 2:] - boxes[:, :2]).prod(axis=1)
    remaining = np.argsort(-scores, kind="stable")
    keep_indices = []
    while len(remaining):
        best, others = remaining[0], remaining[1:]
        keep_indices.append(best)
        top_left = np.maximum(boxes[others, :2], boxes[best, :2])
        intersection = (
            (np.minimum(boxes[others, 2:], boxes[best, 2:]) - top_left)
            .clip(0)
            .prod(axis=1)
        )
        exceeds_iou = intersection > iou_threshold * (
            areas[others] + areas[best] - intersection
        )
        remaining = others[~exceeds_iou | (class_ids[others] != class_ids[best])]
    return keep_indices
