"""Run a quotelens job: ``python -m quotelens <job> [options]``."""

from quotelens.cli import main

main()
