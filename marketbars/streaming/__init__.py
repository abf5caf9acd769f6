"""Structured Streaming loads: minute polls, exact-repeat removal, live 5-minute bars, daily loads."""
