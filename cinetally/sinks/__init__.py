"""Output writers. Each overwrites its own directory and leaves sibling directories untouched."""
