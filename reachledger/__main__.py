"""CLI entry point. Run with ``python -m reachledger`` or pass this file to ``spark-submit``."""

from reachledger.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
