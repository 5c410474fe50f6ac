"""Entry point for ``python -m landloom``."""

from landloom.cli import main

if __name__ == "__main__":
    main()
