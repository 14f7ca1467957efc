"""Model stages: embedding and batched chat generation on Spark workers.

Backends are small picklable objects shipped to Python workers with the
task; each worker builds heavy state (model weights, HTTP sessions) once
and caches it per process.

* Encoders implement ``encode(texts) -> ndarray[n, width]`` of unit rows.
* Chat backends implement ``complete(requests) -> list[str | None]``, where a
  request is a dict with ``messages``, ``temperature``, ``max_tokens`` and
  ``response_schema`` (JSON Schema text).  Backends whose calls can fail
  implement ``answers(requests) -> list[Answer]`` beside it.

Generation runs in ``mapInArrow``: one Arrow batch per call, split into
backend batches of ``batch_size`` rows.  Its output must be staged to
storage before anything filters it, so that each request reaches the model
once per run (see :func:`stage`).
"""

from __future__ import annotations

import json
import logging
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskqa.session import ensure_importable

LOG = logging.getLogger(__name__)

# ---------------------------------------------------------------- encoders


class LetterCountEncoder:
    """Offline stand-in encoder: normalized counts of the letters a..z.

    Deterministic and dependency-free, so retrieval can be run and checked
    without model weights.  Texts without letters get the zero vector.
    """

    name = "letters-26"
    width = 26

    def encode(self, texts) -> np.ndarray:
        out = np.zeros((len(texts), 26), dtype=np.float64)
        base = ord("a")
        for i, t in enumerate(texts):
            if not t:
                continue
            codes = np.frombuffer(t.lower().encode("utf-32-le"), dtype=np.uint32)
            letters = codes[(codes >= base) & (codes < base + 26)] - base
            if letters.size:
                out[i] = np.bincount(letters, minlength=26)
        norms = np.sqrt((out * out).sum(axis=1, keepdims=True))
        np.divide(out, norms, out=out, where=norms > 0)
        return out


class SentenceTransformerEncoder:
    """A sentence-transformers model, loaded once per worker process."""

    def __init__(self, model_name: str, device: str = "cpu"):
        self.name = model_name
        self.device = device

    def _model(self):
        key = ("st", self.name, self.device)
        if key not in _WORKER_CACHE:
            from sentence_transformers import SentenceTransformer

            _WORKER_CACHE[key] = SentenceTransformer(self.name, device=self.device)
        return _WORKER_CACHE[key]

    def encode(self, texts) -> np.ndarray:
        return np.asarray(self._model().encode(list(texts), normalize_embeddings=True),
                          dtype=np.float64)


_WORKER_CACHE: dict = {}


def embed(df: DataFrame, text_col: str, encoder, batch_size: int = 64, out: str = "embedding",
          element_type: str = "float") -> DataFrame:
    """Add a unit-length vector of ``text_col`` (null text is encoded as '')."""
    ensure_importable(df.sparkSession)
    bs = batch_size

    @F.pandas_udf(f"array<{element_type}>")
    def _encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in batches:
            texts = s.fillna("").tolist()
            vecs = [encoder.encode(texts[i:i + bs]) for i in range(0, len(texts), bs)]
            mat = np.vstack(vecs) if vecs else np.zeros((0, 0))
            yield pd.Series(list(mat))

    return df.withColumn(out, _encode(F.col(text_col)))


# ------------------------------------------------------------ chat backends


class Answer(NamedTuple):
    """Outcome of one request: ``answered`` or ``failed``, and how often it was sent."""

    status: str
    sends: int
    text: str | None


class EndpointBackend:
    """A chat-completions HTTP endpoint with schema-constrained output.

    ``token`` is sent as a bearer authorization header.  A call that raises
    is repeated until it was sent ``max_sends`` times; then that request
    alone counts as failed.  ``transport(url, payload, headers) -> dict``
    performs one POST and returns the decoded response; the default uses
    ``urllib``.
    """

    def __init__(self, base_url: str, model: str, timeout: float = 600.0, transport=None,
                 schema_name: str = "reply", token: str | None = None, max_sends: int = 3):
        self.base_url = base_url.rstrip("/")
        self.name = model
        self.timeout = timeout
        self.transport = transport or self._urllib
        self.schema_name = schema_name
        self.max_sends = max_sends
        self._token = token

    def _urllib(self, url, payload, headers):
        req = urllib.request.Request(url, data=json.dumps(payload).encode("utf-8"), headers=headers)
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            return json.loads(resp.read().decode("utf-8"))

    def _answer(self, request) -> Answer:
        for sends in range(1, self.max_sends + 1):
            try:
                return Answer("answered", sends, self._one(request))
            except Exception as e:  # a transport may raise anything; the request is reported as failed
                LOG.warning("chat request failed on send %d: %s", sends, type(e).__name__)
        return Answer("failed", self.max_sends, None)

    def _one(self, r):
        payload = {
            "model": self.name,
            "messages": [{"role": m["role"], "content": m["content"]} for m in r["messages"]],
            "temperature": float(r["temperature"]),
            "max_tokens": int(r["max_tokens"]),
        }
        if r.get("response_schema"):
            payload["response_format"] = {
                "type": "json_schema",
                "json_schema": {"name": self.schema_name, "schema": json.loads(r["response_schema"])},
            }
        headers = {"Content-Type": "application/json"}
        if self._token:
            headers["Authorization"] = f"Bearer {self._token}"
        body = self.transport(f"{self.base_url}/v1/chat/completions", payload, headers)
        choices = (body or {}).get("choices") or []
        return ((choices[0] or {}).get("message") or {}).get("content") if choices else None

    def answers(self, requests) -> list[Answer]:
        """One answer per request; a batch is sent concurrently and answered in order."""
        with ThreadPoolExecutor(max_workers=max(1, len(requests))) as pool:
            return list(pool.map(self._answer, requests))

    def complete(self, requests) -> list:
        return [a.text for a in self.answers(requests)]


def _ticket_text(request) -> str:
    content = request["messages"][-1]["content"] if request["messages"] else ""
    marker = "Ticket:\n"
    at = content.rfind(marker)
    return content[at + len(marker):] if at >= 0 else content


def _shape(obj: dict, n: int) -> str:
    """Wrap a reply the way real models sometimes do, chosen by ``n % 7``."""
    text = json.dumps(obj, ensure_ascii=False)
    kind = n % 7
    if kind == 1:
        return "```json\n" + text + "\n```"
    if kind == 2:
        return "Here is the result: " + text + " Let me know if you need more."
    if kind == 3:
        return text[: max(1, len(text) * 2 // 3)]
    if kind == 4:
        return "I cannot grade this ticket."
    return text


class StandInGrader:
    """Offline stand-in quality model: the score follows the context length."""

    name = "stand-in-grader"

    def complete(self, requests) -> list:
        out = []
        for r in requests:
            ctx = _ticket_text(r)
            score = min(100, len(ctx) * 100 // 1500)
            reason = "long, detailed ticket" if score >= 70 else "short ticket"
            out.append(_shape({"score": score, "keep": score >= 70, "reason": reason}, len(ctx)))
        return out


class StandInWriter:
    """Offline stand-in Q&A model: copies slices of the ticket into the reply."""

    name = "stand-in-writer"

    def complete(self, requests) -> list:
        out = []
        for r in requests:
            ctx = _ticket_text(r)
            words = [w for w in ctx.split() if w.isalpha()]
            obj = {"question": ctx[:200], "answer": ctx[-400:], "summary": ctx[:100],
                   "tags": sorted(set(w.lower() for w in words[:8]))[:8]}
            out.append(_shape(obj, len(ctx) // 3))
        return out


REQUEST_COLUMNS = ("messages", "temperature", "max_tokens", "response_schema")


def generate(df: DataFrame, backend, batch_size: int = 16, concurrency: int | None = None,
             out: str = "generated_text") -> DataFrame:
    """Add the backend's reply, its ``status`` and its ``sends`` to each request row.

    Rows need ``messages``, ``temperature``, ``max_tokens`` and
    ``response_schema``.  ``concurrency`` sets the number of parallel
    backend clients (tasks); by default the input partitioning is used.
    """
    ensure_importable(df.sparkSession)
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.StringType()), T.StructField("status", T.StringType()),
                                           T.StructField("sends", T.IntegerType())])
    bs = batch_size

    def run(batches):
        # Only one backend batch of requests is held as Python objects at a time.
        for batch in batches:
            replies = []
            wanted = batch.select([c for c in REQUEST_COLUMNS if c in batch.schema.names])
            for i in range(0, batch.num_rows, bs):
                requests = [{"response_schema": None, **r, "messages": r["messages"] or []}
                            for r in wanted.slice(i, bs).to_pylist()]
                replies.extend(backend.answers(requests) if hasattr(backend, "answers")
                               else (Answer("answered", 1, text) for text in backend.complete(requests)))
            added = (pa.array([a.text for a in replies], pa.string()), pa.array([a.status for a in replies], pa.string()),
                     pa.array([a.sends for a in replies], pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], schema.names)

    src = df.repartition(concurrency) if concurrency else df
    return src.mapInArrow(run, schema)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back.

    Model replies must be durable before any filter reads them: Spark may
    otherwise recompute a stage, calling the model again.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
