"""Entry point for ``python -m cartcast``."""

from cartcast.cli import main

if __name__ == "__main__":
    main()
