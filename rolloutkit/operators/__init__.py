"""The rollout service's data work as DataFrame operators."""
