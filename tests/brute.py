"""Plain-Python versions of jobs, written independently of the Spark code, for tests."""

from __future__ import annotations

import base64
import math
import re
from collections import defaultdict

INT = r"[+-]?[0-9]+"
NUM = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
HEADER = re.compile(rb"P6\n([0-9]+) ([0-9]+)\n255\n")
MARK = b"|violation"


def decodes(b):
    if not b:
        return False
    m = HEADER.match(b)
    if not m:
        return False
    w, h = int(m.group(1)), int(m.group(2))
    return w > 0 and h > 0 and len(b) - m.end() >= w * h * 3


def label_objects(files):
    """files: iterable of (path, content) -> list of dicts of accepted objects with pixel corners."""
    out = []
    for path, content in files:
        split = path.split("/")[0]
        name = path.rsplit("/", 1)[-1]
        image = name[:-4] if name.endswith(".txt") else name
        for no, raw in enumerate(content.split("\n"), 1):
            line = (raw[:-1] if raw.endswith("\r") else raw).strip(" ")
            if not line:
                continue
            tok = line.split(" ")
            n = len(tok)
            if not (re.fullmatch(INT, tok[0]) and all(re.fullmatch(NUM, t) for t in tok[1:])):
                continue
            if not (n == 5 or (n >= 7 and n % 2 == 1)):
                continue
            c = [float(t) for t in tok[1:]]
            if n == 5:
                box = ((c[0] - c[2] / 2) * 640, (c[1] - c[3] / 2) * 640, (c[0] + c[2] / 2) * 640, (c[1] + c[3] / 2) * 640)
            else:
                xs, ys = c[0::2], c[1::2]
                box = (min(xs) * 640, min(ys) * 640, max(xs) * 640, max(ys) * 640)
            out.append(dict(split=split, image=image, line_no=no, class_id=int(tok[0]), box=box))
    return out


def iou(a, b):
    iw = max(0.0, min(a[2], b[2]) - max(a[0], b[0]))
    ih = max(0.0, min(a[3], b[3]) - max(a[1], b[1]))
    inter = iw * ih
    union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
    return inter / union if union != 0 else 0.0


def predictions(stills, images):
    """stills: (image, class_id, confidence, xyxy); images: {image: [splits]}."""
    out = []
    for image, cls, conf, xyxy in stills:
        for split in images.get(image, []):
            for i, c in enumerate(cls):
                out.append(dict(split=split, image=image, idx=i + 1, class_id=c, conf=conf[i], box=tuple(xyxy[i])))
    return out


def true_positives(preds, truth, t):
    """Set of (split, image, idx) that are true positives at IoU threshold t."""
    by_key = defaultdict(list)
    for g in truth:
        by_key[(g["split"], g["image"], g["class_id"])].append(g)
    cands = defaultdict(list)
    for p in preds:
        best = None
        for g in by_key.get((p["split"], p["image"], p["class_id"]), []):
            v = iou(p["box"], g["box"])
            if best is None or v > best[0] or (v == best[0] and g["line_no"] < best[1]):
                best = (v, g["line_no"])
        if best is not None and best[0] >= t:
            cands[(p["split"], p["image"], best[1])].append(p)
    tp = set()
    for ps in cands.values():
        w = min(ps, key=lambda p: (-p["conf"], p["idx"]))
        tp.add((w["split"], w["image"], w["idx"]))
    return tp


def ap(ranked_tp, n_truth):
    """Area under the monotone precision/recall curve."""
    hits, prec = 0, []
    for k, hit in enumerate(ranked_tp, 1):
        hits += hit
        prec.append(hits / k)
    area = 0.0
    for k, hit in enumerate(ranked_tp):
        if hit:
            area += max(prec[k:]) / n_truth
    return area


def per_class_ap(preds, truth):
    """{(split, class): (truth, predictions, ap50, ap50_95, tp50)} for classes with truth."""
    ts = [round(0.5 + 0.05 * k, 2) for k in range(10)]
    tps = {t: true_positives(preds, truth, t) for t in ts}
    n_truth = defaultdict(int)
    for g in truth:
        n_truth[(g["split"], g["class_id"])] += 1
    out = {}
    for key, n in n_truth.items():
        ps = sorted([p for p in preds if (p["split"], p["class_id"]) == key],
                    key=lambda p: (-p["conf"], p["image"], p["idx"]))
        aps = [ap([(p["split"], p["image"], p["idx"]) in tps[t] for p in ps], n) for t in ts]
        tp50 = sum((p["split"], p["image"], p["idx"]) in tps[0.5] for p in ps)
        out[key] = (n, len(ps), aps[0], sum(aps) / len(aps), tp50)
    return out


def b64(data):
    return base64.b64encode(data).decode()


def evidence_consumer(rows, every=10):
    """rows: (key, value, topic, partition, offset) -> {(partition, offset): (key, ordinal, frame_id, frame)}."""
    groups = defaultdict(list)
    for key, value, topic, part, off in rows:
        groups[key].append((part, off, value, topic))
    out = {}
    for key, items in groups.items():
        n = 0
        for part, off, value, topic in sorted(items, key=lambda r: (r[0], r[1])):
            if value is None or not value.endswith(MARK):
                continue
            ordinal, n = n, n + 1
            img = value[:-len(MARK)]
            if ordinal % every == 0 and decodes(img):
                out[(part, off)] = (None if key is None else key.decode(), ordinal, f"{topic}:{part}:{off}", b64(img))
    return out


def history(files):
    """files: (run, path, content) -> {(run, epoch): {column: value}} from results.csv files."""
    names = {"metrics/precision(B)": "precision", "metrics/recall(B)": "recall",
             "metrics/mAP50(B)": "map50", "metrics/mAP50-95(B)": "map50_95"}
    out = {}
    for run, path, content in files:
        if not path.endswith("results.csv"):
            continue
        lines = [l[:-1] if l.endswith("\r") else l for l in content.split("\n")]
        header = [h.strip() for h in lines[0].split(",")]
        for line in lines[1:]:
            if not line.strip():
                continue
            cells = [c.strip() for c in line.split(",")]
            row = dict(zip(header, cells))
            try:
                epoch = int(row.get("epoch", ""))
            except ValueError:
                continue
            vals = {}
            for h in header:
                if h == "epoch":
                    continue
                cell = row.get(h, "")
                try:
                    v = float(cell)
                    v = None if math.isnan(v) else v
                except ValueError:
                    v = None
                vals[names.get(h, h.replace("/", "_"))] = v
            out[(run, epoch)] = vals
    return out


def camera_frames(messages, detections):
    """{camera: [(ts, partition, offset, topic, detections)]} of valid scored frames in order.

    messages: (topic, partition, offset, key, value, ts); detections: {position: (classes, scores, boxes)}.
    """
    found = {}
    for topic, part, off, key, value, ts in messages:
        dets = detections.get((topic, part, off))
        if dets and None not in dets and decodes(value):
            found[topic, part, off] = (None if key is None else key.decode(), ts, list(zip(*dets)))
    cameras = defaultdict(list)
    for (topic, part, off), (camera, ts, dets) in found.items():
        cameras[camera].append((ts, part, off, topic, dets))
    return {c: sorted(f, key=lambda r: r[:3]) for c, f in cameras.items()}


def tracked(cameras, min_iou=0.3):
    """{(partition, offset, det_idx): (partition, offset, det_idx) of the object's first box}."""
    owner = {}
    for camera, frames in cameras.items():
        before = None
        for frame in frames:
            _, part, off, _, dets = frame
            pairs = []
            if before and camera not in (None, "frame"):
                pairs = sorted((-iou(a[2], b[2]), i, j) for i, a in enumerate(before[4], 1)
                               for j, b in enumerate(dets, 1) if a[0] == b[0] and iou(a[2], b[2]) >= min_iou)
            left, right = set(), {}
            for _, i, j in pairs:
                if i not in left and j not in right:
                    left.add(i)
                    right[j] = owner[before[1], before[2], i]
            for j in range(1, len(dets) + 1):
                owner[part, off, j] = right.get(j, (part, off, j))
            before = frame
    return owner
