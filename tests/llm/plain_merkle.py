"""Pure-Python reference implementation of Merkle trees, used to verify the manifest."""

from hashlib import sha256

from tests.support import group_by_key


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def hash_leaf(*values):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_tree(nodes, arity):
    """Return the root hash and each node's inclusion proof, as (left siblings, right siblings) per level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for proof, position in zip(proofs, positions, strict=True):
            siblings, offset = sibling_groups[position // arity], position % arity
            proof.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        nodes, positions = [digest(*siblings) for siblings in sibling_groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def fold(node, proof):
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node


def entries(rows, arity):
    """Return a (key, leaf, subroot, root, proof) entry for each (key, group, leaf) row."""
    groups = group_by_key(
        sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[2])),
        lambda row: row[1],
    )
    group_names = sorted(
        groups, key=lambda name: (name is not None, (name or "").encode())
    )
    subtrees = [
        build_tree([row[2] for row in groups[name]], arity) for name in group_names
    ]
    root, subroot_proofs = (
        build_tree([subroot for subroot, _ in subtrees], arity)
        if subtrees
        else (None, [])
    )
    return [
        (key, leaf, subroot, root, proof + subroot_proof)
        for name, (subroot, proofs), subroot_proof in zip(
            group_names, subtrees, subroot_proofs, strict=True
        )
        for (key, _, leaf), proof in zip(groups[name], proofs, strict=True)
    ]
