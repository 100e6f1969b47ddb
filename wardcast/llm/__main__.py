"""Entry point for ``spark-submit`` and ``python -m wardcast.llm``."""

from wardcast.llm.cli import main

if __name__ == "__main__":
    main()
