"""Entry point for ``spark-submit`` and ``python -m wardcast``."""

from wardcast.cli import main

if __name__ == "__main__":
    main()
