"""Entry point for ``python -m shardfit`` and ``spark-submit``."""

from shardfit.cli import main

if __name__ == "__main__":
    main()
