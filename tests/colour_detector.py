"""A detector for test images: it finds rectangles painted in the colour of their class."""

from __future__ import annotations

import numpy as np

from roadwatch.functions.imaging import class_colour


class ColourKeyDetector:
    """Finds each class by its key colour: one box around all pixels of that colour.

    Confidence is the share of the box covered by the colour.
    """

    def __init__(self, classes=range(11), frame_size=(640, 640), min_pixels: int = 2):
        self.classes = list(classes)
        self.frame_size = frame_size
        self.min_pixels = min_pixels

    def detect(self, images):
        out = []
        for img in images:
            h, w = img.shape[:2]
            sx, sy = self.frame_size[0] / w, self.frame_size[1] / h
            cls, conf, boxes = [], [], []
            for k in self.classes:
                mask = np.all(img == np.array(class_colour(k), np.uint8), axis=2)
                n = int(mask.sum())
                if n < self.min_pixels:
                    continue
                ys, xs = np.nonzero(mask)
                x1, x2, y1, y2 = xs.min(), xs.max() + 1, ys.min(), ys.max() + 1
                cls.append(k)
                conf.append(round(n / float((x2 - x1) * (y2 - y1)), 6))
                boxes.append([x1 * sx, y1 * sy, x2 * sx, y2 * sy])
            order = sorted(range(len(cls)), key=lambda i: -conf[i])
            out.append(([cls[i] for i in order], [conf[i] for i in order], [boxes[i] for i in order]))
        return out
