"""CLI entry point for ``python -m calltone`` and ``spark-submit calltone/__main__.py``."""

from calltone.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
