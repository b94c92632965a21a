"""Entry point for ``python -m tiltyard`` and ``spark-submit``."""

from tiltyard.cli import main

if __name__ == "__main__":
    main()
