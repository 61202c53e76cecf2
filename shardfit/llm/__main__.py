"""Entry point for ``python -m shardfit.llm`` and ``spark-submit``."""

from shardfit.llm.cli import main

if __name__ == "__main__":
    main()
