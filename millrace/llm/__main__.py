"""Entry point for running the corpus commands with `python -m millrace.llm` or `spark-submit`."""

from millrace.llm.cli import main

if __name__ == "__main__":
    main()
