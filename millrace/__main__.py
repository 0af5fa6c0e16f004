"""Entry point for `python -m millrace` and for `spark-submit`."""

from millrace.cli import main

if __name__ == "__main__":
    main()
