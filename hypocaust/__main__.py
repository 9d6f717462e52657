"""CLI entry point for `python -m hypocaust` and `spark-submit`."""

from hypocaust.cli import main

if __name__ == "__main__":
    main()
