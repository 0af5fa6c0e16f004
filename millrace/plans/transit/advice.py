"""Prompt and offline text model for generating control room advice on passenger surges."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, format_string

from millrace.operators.inference import TextModel

MAX_ADVICE_TOKENS = 300
PROMPT_TEMPLATE = (
    "You assist the control room of a metro.\n"
    "Station: %s\n"
    "Line: %s\n"
    "Direction: %s\n"
    "Passengers in the last five minutes: %s\n"
    "Usual number of passengers: %s\n"
    "Trains that called: %s\n"
    "Answer in at most three sentences. Offer a possible cause of the crowd, without stating it as a fact, "
    "rate the severity, and name one immediate action for the staff. Do not suggest adding a train, "
    "as none can be brought into service in time."
)


def build_surge_prompt() -> Column:
    """Build the prompt for a surge, with its baseline rounded to one decimal place."""
    baseline = col("baseline_avg").cast("decimal(30,1)").cast("string")
    prompt_args = (
        "current_station",
        "metro_line",
        "direction",
        "total_headcount",
        baseline,
        "active_trains",
    )
    return format_string(PROMPT_TEMPLATE, *prompt_args)


def create_offline_advisor() -> TextModel:
    """Create a rule-based stub for a hosted model. Each word counts as one token."""

    def generate_advice(prompt: str) -> str:
        headcount, baseline = re.findall(
            r"minutes: (\S+)\nUsual number of passengers: (\S+)\n", prompt
        )[-1]
        if float(headcount) > 3 * float(baseline):
            severity = "high"
            action = "Hold passengers at the gates and send extra staff to the platform"
        else:
            severity = "moderate"
            action = (
                "Announce the next departure and spread passengers along the platform"
            )
        return f"An event nearby or a delay on a connecting line may be the cause. Severity is {severity}. {action}."

    def generate_responses(prompts: Sequence[str], max_tokens: int) -> list[str]:
        return [
            " ".join(generate_advice(prompt).split()[:max_tokens]) for prompt in prompts
        ]

    return generate_responses
