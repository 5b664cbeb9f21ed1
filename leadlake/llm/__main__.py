"""Entry point for ``python -m leadlake.llm``."""

from leadlake.llm.cli import main

if __name__ == "__main__":
    main()
