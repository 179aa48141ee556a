"""Replay uplinks through the messaging server's rules.

The rules apply to each valid frame of a network in ``(ts, seq)`` order:

* Every frame registers or refreshes its sender, and releases the oldest command queued for that sender.
* A DISCOVER opens a session. If it released no command, it also sweeps the registry (evicts expired devices) and
  receives a roster.
* A COMMAND is queued for the earliest-registered device with its address. That target, or null if there
  is none, overwrites the target of the sender's oldest open session.
* An ACK closes the oldest open session whose target is its sender.

A replay makes three *decisions* per command: its target (``routing``), the frame that releases it (``releases``)
and the session it is bound to (``sessions``). Each is a fixed sequence of windows and joins, so only the few
interdependent frames need sequential processing (``doubts``, ``contests``). The log, rosters, downlinks and
state are then derived with ordinary joins and windows (``server``).
"""
