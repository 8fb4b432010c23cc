"""``python -m hectoscope`` runs a job from the command line."""

from hectoscope.cli import main

main()
