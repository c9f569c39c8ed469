"""Object detectors as plug-ins.

A detector is built on each Python worker by a picklable factory and
cached there, so the model is loaded once per worker, not per batch or
per row.  ``detect(images)`` takes a list of RGB arrays and returns, per
image, ``(class_ids, confidences, boxes)`` with boxes ``[x1, y1, x2, y2]``
in pixels of a ``frame_size`` frame (640 x 640 by default).
"""

from __future__ import annotations

import numpy as np

from roadwatch.functions.imaging import stretch

_CACHE: dict = {}


def cached(factory):
    """The detector built by ``factory`` on this worker, built on first use."""
    key = getattr(factory, "cache_key", None) or id(factory)
    if key not in _CACHE:
        _CACHE[key] = factory()
    return _CACHE[key]


class OnnxDetector:
    """Adapter for an exported detector in ONNX form.

    The model takes ``1 x 3 x S x S`` float input in 0..1 and returns rows of
    ``x1, y1, x2, y2, score, class`` in input pixels (the end-to-end export
    of common one-stage detectors).  Needs ``onnxruntime`` and the weights, or a
    ``session`` that is already open.
    """

    def __init__(self, path: str | None = None, size: int = 640, min_conf: float = 0.0, max_det: int = 300,
                 session=None):
        if session is None:
            import onnxruntime
            session = onnxruntime.InferenceSession(path, providers=["CPUExecutionProvider"])
        self.session = session
        self.input = self.session.get_inputs()[0].name
        self.size, self.min_conf, self.max_det = size, min_conf, max_det

    def detect(self, images):
        out = []
        for img in images:
            x = stretch(img, self.size, self.size).astype(np.float32).transpose(2, 0, 1)[None] / 255.0
            rows = np.asarray(self.session.run(None, {self.input: x})[0]).reshape(-1, 6)
            rows = rows[rows[:, 4] >= self.min_conf]
            rows = rows[np.argsort(-rows[:, 4], kind="stable")][: self.max_det]
            out.append(([int(c) for c in rows[:, 5]], [float(s) for s in rows[:, 4]],
                        [[float(v) for v in r[:4]] for r in rows]))
        return out
