"""Batch inference over a column of prompts using a caller-supplied text model."""

import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import rand

# Takes prompts and a token limit, and returns one answer per prompt. It is serialized to the executors.
TextModel = Callable[[Sequence[str], int], Sequence[str]]

PROMPTS_PER_CALL = 64
# Errors indicating that the model is unreachable, as opposed to rejecting the request.
TRANSIENT_ERRORS = (ConnectionError, TimeoutError)
MAX_CONSECUTIVE_ERRORS = 5


def run_inference(
    prompts_df: DataFrame,
    model: TextModel,
    max_tokens: int,
    concurrency: int | None = None,
    prompts_per_call: int = PROMPTS_PER_CALL,
    prompts_per_second: float | None = None,
) -> DataFrame:
    """Send each distinct `prompt` to the model once and return `(prompt, answer, failure)`.

    Exactly one of `answer` and `failure` is null. An empty answer or an exception fails only the prompts
    involved. After `MAX_CONSECUTIVE_ERRORS` consecutive transient errors, a circuit breaker fails the
    task's remaining prompts without calling the model, so an outage costs only a few timeouts regardless
    of input size. Prompt order is randomized on each run, so prompts that always time out cannot
    repeatedly block the same other prompts.

    Every action on the result calls the model again, so materialize it first. `concurrency` sets how many
    tasks call the model at once; by default it depends on the input size. `prompts_per_second` is a
    rate limit split evenly across those tasks, and therefore requires `concurrency`.
    """
    prompt_interval = seconds_per_prompt(concurrency, prompts_per_second)

    def call_model(
        prompts: list[str],
    ) -> tuple[list[tuple[str, str | None, str | None]], bool]:
        """Make one rate-limited call. Return a row per prompt and whether a transient error occurred."""
        next_call_at = time.monotonic() + len(prompts) * prompt_interval
        try:
            answers = list(zip(prompts, model(prompts, max_tokens), strict=True))
        except Exception as error:
            return [(prompt, None, repr(error)) for prompt in prompts], isinstance(
                error, TRANSIENT_ERRORS
            )
        finally:
            time.sleep(max(next_call_at - time.monotonic(), 0))
        return [
            (prompt, answer or None, None if answer else "empty answer")
            for prompt, answer in answers
        ], False

    def predict_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        consecutive_errors: list[str] = []
        for batch in batches:
            pending = batch["prompt"]
            while len(pending) and len(consecutive_errors) < MAX_CONSECUTIVE_ERRORS:
                rows, is_transient_error = call_model(
                    pending.iloc[:prompts_per_call].tolist()
                )
                pending = pending.iloc[prompts_per_call:]
                consecutive_errors = (
                    [*consecutive_errors, rows[0][2]] if is_transient_error else []
                )
                yield pd.DataFrame(rows, columns=["prompt", "answer", "failure"])
            if len(pending):
                yield pd.DataFrame(
                    {
                        "prompt": pending,
                        "answer": None,
                        "failure": f"not asked after {consecutive_errors[-1]}",
                    }
                )

    distinct_df = prompts_df.select("prompt").distinct()
    partitioned_df = (
        distinct_df.repartition(concurrency, "prompt") if concurrency else distinct_df
    )
    randomized_df = partitioned_df.sortWithinPartitions(rand())
    return randomized_df.mapInPandas(
        predict_partition, "prompt string, answer string, failure string"
    )


def seconds_per_prompt(
    concurrency: int | None, prompts_per_second: float | None
) -> float:
    """Return the minimum seconds a task must spend per prompt to respect the shared rate limit, or 0 if unlimited."""
    if prompts_per_second is None:
        return 0.0
    if not concurrency or prompts_per_second <= 0:
        raise ValueError(
            "a quota must be positive, and needs the number of tasks that share it"
        )
    return concurrency / prompts_per_second
