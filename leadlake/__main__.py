"""Entry point for ``python -m leadlake`` and ``spark-submit``."""

from leadlake.cli import main

if __name__ == "__main__":
    main()
