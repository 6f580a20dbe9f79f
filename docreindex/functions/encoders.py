"""Encoders to plug into the embedding operators.

* :class:`PayloadShapeEncoder` — a deterministic encoder that describes a
  payload by the sizes of its sections.  It needs no model, so it exercises
  the whole batching and write path (and lets a dry rehearsal of an embedding
  run produce checkable vectors).
* :func:`json_endpoint_encoder` — adapts a function that posts a request body
  to a model endpoint: it sends ``{"resumes": [payload, ...]}`` and expects a
  JSON array with one vector per payload, in order.
"""

from __future__ import annotations

import json
from typing import Callable, Sequence

from docreindex.operators.embed import EncoderError


class PayloadShapeEncoder:
    """Maps each payload to ``[size(section) for section in sections]`` as floats.

    A list section contributes its number of entries, a text section its length
    in characters; zeros fill the vector up to ``width``.  ``fail_on`` (a
    predicate over the parsed payload) makes the whole batch fail with status
    400, to rehearse error handling.
    """

    def __init__(self, sections: Sequence[str], fail_on: Callable[[dict], bool] | None = None, width: int = 0):
        self.sections = tuple(sections)
        self.fail_on = fail_on
        self.padding = [0.0] * (width - len(self.sections))

    def __call__(self, payloads: list) -> list:
        docs = [json.loads(p) for p in payloads]
        if self.fail_on is not None and any(self.fail_on(d) for d in docs):
            raise EncoderError("payload rejected by the encoder", status=400)
        return [[float(len(d.get(s) or "")) for s in self.sections] + self.padding for d in docs]


def account_divisible_by(divisor: int, null_fails: bool) -> Callable[[dict], bool]:
    """Predicate over a payload: its ``accountId`` is divisible by ``divisor`` (or null)."""

    def check(doc: dict) -> bool:
        account = doc.get("accountId")
        if account is None:
            return null_fails
        return account % divisor == 0

    return check


def request_body(payloads: list) -> str:
    """The model request for one batch: ``{"resumes": [...]}`` with payloads in order."""
    return '{"resumes":[' + ",".join(payloads) + "]}"


def json_endpoint_encoder(invoke: Callable[[str], str]) -> Callable[[list], list]:
    """Encoder over a ``request body -> response body`` function of a model endpoint."""

    def encode(payloads: list) -> list:
        vectors = json.loads(invoke(request_body(payloads)))
        if not isinstance(vectors, list) or len(vectors) != len(payloads):
            raise EncoderError("model reply does not hold one vector per payload")
        return vectors

    return encode
