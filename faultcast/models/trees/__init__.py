"""Unpruned Gini decision trees and random forests whose nodes are stored in a DataFrame.

An unpruned tree has about as many nodes as training rows, so it cannot be held on a single machine
the way MLlib holds its trees. MLlib also caps the depth at 30 and has no minimum split size.

Each tree is stored as subtrees, called *branches*. The top subtree, the *trunk*, is split using
histograms that tasks compute for many trees in one scan of the stored rows. The trunk's frontier
nodes, its *exits*, are distributed to tasks, each of which grows the remaining subtree locally. A
node that is still too large for one task is stored separately and gets its own trunk in the next
*stage*.

Distributed and task-local training use the same sample and candidate features, evaluate every
threshold and break ties identically, so the trees do not depend on where the handoff happens.

A *grove* is a group of subtrees whose rows are shuffled together, once for the whole group. Trees
whose trunks split on the same features share groves, because their exits hold nearly the same rows.
"""
