"""Retry rules of the product-categorisation service client.

A submission is retried only when the service answers 429 (rate limited),
after a wait, up to ``max_attempts`` submissions in all. Any other non-200
status, a missing reply, a failed request, or a 200 reply without a
non-empty "job_id" ends the submission with an error; nothing raises, so one bad product never
fails the whole job.

The functions here run on executors. The module uses only the standard
library (pandas is imported inside the task), so it can be shipped to the
executors by value and needs no installed package there.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Callable, Optional

RATE_LIMITED = 429
OK = 200

# send(attempt) -> (http_status, body), or None when the service gave no reply.
Sender = Callable[[int], Optional[tuple[int, str]]]


@dataclass(frozen=True)
class Outcome:
    job_id: Optional[str]
    attempts: int
    error: Optional[str]


def job_id_of(body: str) -> Optional[str]:
    """The non-empty string "job_id" of a JSON reply body, else None."""
    try:
        parsed = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(parsed, dict):
        return None
    value = parsed.get("job_id")
    if value is None or value == "":
        return None
    return str(value)


def submit_with_retries(send: Sender, max_attempts: int = 3, backoff_s: float = 20.0,
                        sleep: Callable[[float], None] = lambda s: None) -> Outcome:
    """Submit until success, a non-retryable answer, or ``max_attempts`` submissions."""
    for attempt in range(1, max_attempts + 1):
        try:
            reply = send(attempt)
        except Exception as error:
            return Outcome(None, attempt, f"request failed: {type(error).__name__}: {error}")
        if reply is None:
            return Outcome(None, attempt, "no reply from service")
        status, body = reply
        if status == RATE_LIMITED:
            if attempt == max_attempts:
                return Outcome(None, attempt, f"rate limited after {attempt} attempts")
            sleep(backoff_s)
            continue
        if status != OK:
            return Outcome(None, attempt, f"service returned HTTP {status}")
        job_id = job_id_of(body)
        if job_id is None:
            return Outcome(None, attempt, "reply carries no job_id")
        return Outcome(job_id, attempt, None)
    return Outcome(None, max_attempts, "no attempt made")


def scripted_client():
    """A client answering attempt k from the row's scripted replies (attempt, status, body)."""

    def client(content, language, attempt, scripted):
        for reply in scripted if scripted is not None else ():
            if reply["attempt"] == attempt:
                return int(reply["http_status"]), reply["body"]
        return None

    return client


def classify_partitions(client_factory, language: str, max_attempts: int, backoff_s: float,
                        sleep: Callable[[float], None]):
    """mapInPandas body: one client per task, one retry loop per distinct content."""

    def run(batches):
        import pandas as pd

        client = client_factory()
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                content = row.content
                scripted = getattr(row, "replies", None)

                def send(attempt: int, content=content, scripted=scripted):
                    return client(content, language, attempt, scripted)

                result = submit_with_retries(send, max_attempts, backoff_s, sleep)
                out.append((content, result.job_id, result.attempts, result.error))
            yield pd.DataFrame(out, columns=["content", "job_id", "attempts", "error"])

    return run
