"""JSON message decoding, plus traffic metrics and change history derived from the message log."""
